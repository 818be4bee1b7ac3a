"""Default settings for the named queries."""

from datetime import datetime

EXTRACT_START = datetime(2020, 11, 1)
EXTRACT_END = datetime(2023, 11, 1)
PAGE_ROWS = 100_000
PREVIEW_ROWS = 100

ORIGIN = "Gallery Green"
AS_OF = datetime(2023, 10, 18, 14, 30)

SEED = 42
