"""Sending line protocol to a store's write endpoint, many lines a request.

Requests are sent by the tasks that hold the lines.  Each is repeated until the
store acknowledges it, and a request that never is fails the job, so nothing is
lost without a word.  A task that is repeated after a lost executor sends its
requests again, with the same lines.
"""

from __future__ import annotations

import time
import urllib.error
import urllib.request
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.session import saved

#: Sends one request and returns the answer's status.
Sender = Callable[[bytes], int]

ACKNOWLEDGED = (200, 204)

_LINE = r"^[^,]+,symbol=((?:\\[, =]|[^, =])*) price=[^,]*,quantity=([^,]*),is_buyer_maker=([01])i "


def http_sender(endpoint: str, timeout: float = 5) -> Sender:
    """Posts requests to ``endpoint``, waiting at most ``timeout`` seconds for an answer."""
    def send(body: bytes) -> int:
        request = urllib.request.Request(endpoint, body, {"Content-Type": "text/plain; charset=utf-8"})
        try:
            with urllib.request.urlopen(request, timeout=timeout) as answer:
                return answer.status
        except urllib.error.HTTPError as refused:
            return refused.code

    return send


def keep(body: bytes) -> int:
    """Acknowledges every request; what was sent is in the result of :func:`deliver`."""
    return 204


def deliver(lines: DataFrame, send: Sender, per_request: int = 5000, retries: int = 5, wait: float = 0.5) -> DataFrame:
    """Send column ``line`` and return the acknowledged requests, one ``body`` each.

    Runs when called, and only then: the result is stored, so using it sends
    nothing.  ``wait`` seconds pass before the first repetition, twice as many
    before the next, and so on.
    """
    def request(body: bytes) -> None:
        answer: object = None
        for attempt in range(retries + 1):
            if attempt:
                time.sleep(wait * 2 ** (attempt - 1))
            try:
                answer = send(body)
            except OSError as lost:  # no connection, or no answer in time
                answer = lost
            if answer in ACKNOWLEDGED:
                return
        raise RuntimeError(f"a request was not acknowledged after {retries} repetitions: {answer!r}")

    def run(batches):
        held: list[str] = []
        for batch in batches:
            held += batch.column(0).to_pylist()
            while len(held) >= per_request:
                yield from sent(held[:per_request])
                held = held[per_request:]
        if held:
            yield from sent(held)

    def sent(some: list[str]):
        body = "".join(line + "\n" for line in some).encode()
        request(body)
        yield pa.RecordBatch.from_arrays([pa.array([body], pa.binary())], names=["body"])

    return saved(lines.select("line").mapInArrow(run, "body binary"))


def received(requests: DataFrame) -> DataFrame:
    """The trades in acknowledged requests as the store reads them: ``symbol, quantity, is_buyer_maker``."""
    line = requests.select(F.explode(F.split(F.col("body").cast("string"), "\n")).alias("line")).where("line != ''")
    part = lambda n: F.regexp_extract("line", _LINE, n)
    return line.select(F.regexp_replace(part(1), r"\\([, =])", "$1").alias("symbol"), part(2).cast("double").alias("quantity"),
                       part(3).cast("int").alias("is_buyer_maker"))
