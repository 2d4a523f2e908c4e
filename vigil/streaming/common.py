"""Helpers shared by the streaming jobs."""

from __future__ import annotations

import uuid

from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def with_trigger(writer: DataStreamWriter, trigger: str | None) -> DataStreamWriter:
    """``None`` or ``"available-now"`` drains the input and stops; any other
    value is a processing-time interval such as ``"30 seconds"``."""
    if trigger is None or trigger == "available-now":
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger)


def query_name(prefix: str) -> str:
    return f"{prefix.replace('-', '_')}_{uuid.uuid4().hex[:8]}"


def await_all(queries: list[StreamingQuery]) -> None:
    """Wait for every query to stop, re-raising the first failure."""
    for q in queries:
        q.awaitTermination()
    for q in queries:
        if q.exception() is not None:
            raise RuntimeError(f"streaming query {q.name} failed: {q.exception()}")
