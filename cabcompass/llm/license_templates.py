"""Text templates for detecting common licenses."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """One text variant of a license. A `restricted` license limits reuse or imposes terms on derivative works."""

    license: str
    restricted: bool
    text: str


_BSD_CONDITIONS = (
    "Redistributions of source code must retain the above copyright notice, this list of conditions and the following"
    " disclaimer. Redistributions in binary form must reproduce the above copyright notice, this list of conditions"
    " and the following disclaimer in the documentation and/or other materials provided with the distribution."
)
_BSD_ENDORSEMENT = (
    "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote"
    " products derived from this software without specific prior written permission."
)


def _gnu_notices(name: str, version: str) -> list[str]:
    return [
        f"GNU {name}, version {version}",
        f"GNU {name} as published by the Free Software Foundation, either version {version} of the License",
    ]


def _creative_commons_notices(code: str, name: str) -> list[str]:
    return [f"CC {code} 4.0", f"Creative Commons {name} 4.0"]


# Notices and distinctive excerpts of each license, keyed by SPDX identifier.
_PERMISSIVE = {
    "MIT": [
        "under the MIT License",
        "under the terms of the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
        ' documentation files (the "Software"), to deal in the Software without restriction',
    ],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0"],
    "BSD-2-Clause": [_BSD_CONDITIONS, "BSD 2-Clause License"],
    "BSD-3-Clause": [f"{_BSD_CONDITIONS} {_BSD_ENDORSEMENT}", "BSD 3-Clause License"],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is"
        " hereby granted"
    ],
    "Unlicense": [
        "This is free and unencumbered software released into the public domain"
    ],
    "CC0-1.0": ["CC0 1.0"],
    "CC-BY-4.0": _creative_commons_notices("BY", "Attribution"),
}
_RESTRICTED = {
    "GPL-2.0": _gnu_notices("General Public License", "2"),
    "GPL-3.0": _gnu_notices("General Public License", "3"),
    "LGPL-2.1": _gnu_notices("Lesser General Public License", "2.1"),
    "LGPL-3.0": _gnu_notices("Lesser General Public License", "3"),
    "AGPL-3.0": _gnu_notices("Affero General Public License", "3"),
    "MPL-2.0": ["Mozilla Public License, v. 2.0", "Mozilla Public License Version 2.0"],
    "CC-BY-SA-4.0": _creative_commons_notices("BY-SA", "Attribution-ShareAlike"),
    "CC-BY-ND-4.0": _creative_commons_notices("BY-ND", "Attribution-NoDerivatives"),
    "CC-BY-NC-4.0": _creative_commons_notices("BY-NC", "Attribution-NonCommercial"),
    "CC-BY-NC-SA-4.0": _creative_commons_notices(
        "BY-NC-SA", "Attribution-NonCommercial-ShareAlike"
    ),
    "CC-BY-NC-ND-4.0": _creative_commons_notices(
        "BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"
    ),
    "LicenseRef-All-Rights-Reserved": ["All rights reserved"],
}

COMMON_LICENSES = tuple(
    LicenseTemplate(spdx_id, restricted, text)
    for restricted, licenses in ((False, _PERMISSIVE), (True, _RESTRICTED))
    for spdx_id, texts in licenses.items()
    for text in texts
)
