"""Running a catch-up (available-now) stream to its end."""

from __future__ import annotations

import time

from pyspark.sql import SparkSession


def run_to_end(query, poll_seconds: float = 0.2) -> None:
    """Wait until the stream has processed everything available and is fully stopped.

    Re-raises the stream's failure, if any.  Waiting for the query to leave
    the active list lets the same checkpoint be started again at once.
    """
    query.awaitTermination()
    query.stop()
    session = SparkSession.getActiveSession()
    while session is not None and any(q.id == query.id for q in session.streams.active):
        time.sleep(poll_seconds)
    if query.exception() is not None:
        raise query.exception()
