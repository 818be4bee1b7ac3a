"""Call a routing service from the executors.

This module imports nothing else from the package and is pickled by value with its tasks, so
executors do not need the package installed.
"""

import json
import logging
import math
import sys
import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import datetime

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Takes two `latitude,longitude` strings and returns the service's JSON. Spark may rerun a task,
# so calls must be idempotent.
Router = Callable[[str, str], str]
# A router that takes the departure time as a third argument, for traffic-aware services.
TimeAwareRouter = Callable[[str, str, datetime], str]

# Statuses that are final for a pair. Any other status is treated as transient and retried.
_TERMINAL_STATUSES = ("OK", "ZERO_RESULTS", "NOT_FOUND", "MAX_ROUTE_LENGTH_EXCEEDED")


@dataclass(frozen=True)
class CallPolicy:
    """Concurrency and retry settings for the service, and the number of responses to batch per write."""

    max_in_flight: int = 4
    attempts: int = 3
    first_pause_seconds: float = 0.5
    pairs_per_batch: int = 20_000


@dataclass(frozen=True)
class StraightLineRouter:
    """An offline router that assumes a one-minute overhead plus constant speed over the haversine distance.

    The duration is doubled for departures at or after `rush_hour`.
    """

    earth_radius_km: float
    minutes_per_km: float = 2.0
    rush_hour: int = 17

    def __call__(
        self, origin: str, destination: str, departure: datetime | None = None
    ) -> str:
        (lat_a, lon_a), (lat_b, lon_b) = (
            map(float, coords.split(",")) for coords in (origin, destination)
        )
        lat_term, lon_term = (
            math.sin(math.radians(degrees) / 2) ** 2
            for degrees in (lat_b - lat_a, lon_b - lon_a)
        )
        haversine = (
            lat_term
            + math.cos(math.radians(lat_a)) * math.cos(math.radians(lat_b)) * lon_term
        )
        distance_km = (
            2
            * self.earth_radius_km
            * math.asin(math.sqrt(min(max(haversine, 0.0), 1.0)))
        )
        minutes = 1 + math.floor(self.minutes_per_km * distance_km)
        if departure and departure.hour >= self.rush_hour:
            minutes *= 2
        element = {
            "duration": {"text": "1 min" if minutes == 1 else f"{minutes} mins"},
            "status": "OK",
        }
        return json.dumps({"rows": [{"elements": [element]}], "status": "OK"})


def bind_departure_time(router: TimeAwareRouter, departure: datetime) -> Router:
    return lambda origin, destination: router(origin, destination, departure)


class RequestDeclinedError(RuntimeError):
    """The service responded without a routing result, for example because of a rate limit."""


def _validate_response(response: str) -> str:
    """Return the response if it is JSON that contains a route or confirms there is none; otherwise raise."""
    payload = json.loads(response)
    elements = [
        element for row in payload.get("rows", []) for element in row["elements"]
    ]
    if not elements or any(
        part.get("status", "OK") not in _TERMINAL_STATUSES
        for part in (payload, *elements)
    ):
        raise RequestDeclinedError
    return response


def _call_with_retries(
    router: Router, policy: CallPolicy, origin: str, destination: str
) -> str | None:
    for attempt in range(policy.attempts):
        if attempt:
            time.sleep(policy.first_pause_seconds * 2 ** (attempt - 1))
        try:
            return _validate_response(router(origin, destination))
        except Exception as error:
            logging.getLogger(__name__).warning(
                "no route from %s to %s: %s", origin, destination, type(error).__name__
            )
    return None


def call_router(pairs: DataFrame, router: Router, policy: CallPolicy) -> DataFrame:
    """Return `origin`, `destination` and the router's `response` (null if all attempts fail) for each pair.

    Each task makes one call at a time, so the number of partitions caps concurrent requests.
    """

    def fetch_responses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            responses = [
                _call_with_retries(
                    router, policy, row["origin_text"], row["destination_text"]
                )
                for row in batch.to_pylist()
            ]
            yield batch.select(["origin", "destination"]).append_column(
                "response", pa.array(responses, pa.string())
            )

    requests = pairs.select("origin", "destination", "origin_text", "destination_text")
    partitioned = requests.repartition(policy.max_in_flight, "origin", "destination")
    return partitioned.mapInArrow(
        fetch_responses, "origin string, destination string, response string"
    )
