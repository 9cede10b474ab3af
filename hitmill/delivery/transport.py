"""Executor-side delivery code: transports and the send loop."""

import abc
import contextlib
import datetime
import json
import re
import textwrap
import urllib.parse
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass, field

import pyarrow as pa
import requests
from pyspark.sql import DataFrame

from hitmill.storage.on_executors import get_file_system

# Bulk request path, relative to the tracker's base URL, and the only status code treated as success.
TRACKING_PATH = "/piwik.php"
HTTP_OK = 200

# Error messages may include the whole request, so receipts truncate them to this many characters.
_MAX_MESSAGE_LENGTH = 1000

RECEIPT_SCHEMA = pa.schema(
    [
        ("file_id", pa.int64()),
        ("batch_no", pa.int64()),
        ("digest", pa.int64()),
        ("run", pa.string()),
        ("attempt", pa.int64()),
        ("n_hits", pa.int64()),
        ("submitted_so_far", pa.int64()),
        ("sent_at", pa.timestamp("us", tz="UTC")),
        ("http_status", pa.int32()),
        ("error", pa.string()),
    ]
)


@dataclass(frozen=True)
class Tracker:
    """Tracker connection settings. `connections` caps concurrent requests to limit load; None uses every core."""

    url: str
    token: str = field(repr=False)
    https_proxy: str | None = field(default=None, repr=False)
    timeout_seconds: float = 60.0
    connections: int | None = 8

    @property
    def endpoint(self) -> str:
        """The URL that bulk requests are posted to."""
        return self.url.rstrip("/") + TRACKING_PATH

    def authorized(self, body: str) -> bytes:
        """Add the auth token to a stored request body and encode it for sending."""
        return f'{{"token_auth":{json.dumps(self.token)},{body[1:]}'.encode()

    def without_secrets(self, message: str) -> str:
        """Redact the token, including its escaped and URL-encoded forms, and any URL credentials from a message."""
        token_variants = {
            self.token,
            json.dumps(self.token)[1:-1],
            urllib.parse.quote(self.token, safe=""),
        }
        for variant in sorted(
            token_variants | {urllib.parse.quote_plus(self.token)},
            key=len,
            reverse=True,
        ):
            if chars := variant.replace("\\", ""):
                message = re.sub(r"\\*".join(map(re.escape, chars)), "[token]", message)
        return re.sub(r"(?<=://)[^/@\s]+@", "", message)


# Takes the payload bytes and the batch row, and returns the HTTP status code.
SendFn = Callable[[bytes, Mapping], int]


class Transport(abc.ABC):
    """Interface for sending payloads to a tracker. Instances are pickled and sent to the executors."""

    def prepare(self, posts: DataFrame) -> DataFrame:
        """Hook for adding small columns needed at send time to each `file_id`, `batch_no` and `attempt` row."""
        return posts

    @abc.abstractmethod
    def connect(self, tracker: Tracker) -> contextlib.AbstractContextManager[SendFn]:
        """Open a connection. This is called on an executor: once per task, and again after any error."""


class HttpTransport(Transport):
    """Posts over HTTP, through the tracker's proxy if it has one."""

    @contextlib.contextmanager
    def connect(self, tracker: Tracker) -> Iterator[SendFn]:
        """Reuse one keep-alive connection for all requests in a task."""
        options = {
            "headers": {"Content-Type": "application/json"},
            "proxies": {"https": tracker.https_proxy} if tracker.https_proxy else None,
            "timeout": tracker.timeout_seconds,
        }
        with requests.Session() as session:
            yield lambda payload, _: session.post(
                tracker.endpoint, data=payload, **options
            ).status_code


class RecordedTransport(Transport):
    """Replays responses from a table of `file_id`, `batch_no`, `attempt` and `http_status`, without network access.

    Requests missing from the table default to HTTP 200. Responses are distributed to the executors with a join.
    """

    def __init__(self, responses: DataFrame):
        self._replies = responses

    def __getstate__(self) -> dict:
        return {}

    def prepare(self, posts: DataFrame) -> DataFrame:
        """Join each request to its recorded response."""
        responses = self._replies.withColumnRenamed("http_status", "answer")
        return posts.join(responses, ["file_id", "batch_no", "attempt"], "left").fillna(
            {"answer": HTTP_OK}
        )

    @contextlib.contextmanager
    def connect(self, tracker: Tracker) -> Iterator[SendFn]:
        """Yield a send function that returns each request's recorded status code."""
        yield lambda _, batch: batch["answer"]


class Journal:
    """Writes one small file per request to shared storage as soon as the response arrives.

    Spark discards the output of a lost or killed task. The journal lets the retried task
    reuse the recorded responses instead of posting the same hits again.
    """

    def __init__(self, folder: str):
        self._system, self._folder = get_file_system(folder)

    def receipt(self, batch: Mapping, post_fn: Callable[[Mapping], dict]) -> dict:
        """Return the journaled receipt for a batch, or post the batch and journal its receipt if there is none."""
        shard_dir = f"{self._folder}/{(batch['file_id'] + batch['batch_no']) % 32}"
        path = f"{shard_dir}/batch-{batch['file_id']}-{batch['batch_no']}.json"
        with contextlib.suppress(FileNotFoundError), self._system.open_input_stream(
            path
        ) as input_stream:
            return json.loads(input_stream.read())
        self._system.create_dir(shard_dir)
        receipt = post_fn(batch)
        temp_path = f"{path}.{uuid.uuid4().hex}.draft"
        with self._system.open_output_stream(temp_path) as output_stream:
            output_stream.write(json.dumps(receipt).encode())
        self._system.move(temp_path, path)
        return receipt


@dataclass(frozen=True)
class Sender:
    """The `mapInArrow` callable that posts a partition's batches and yields their receipts."""

    tracker: Tracker
    transport: Transport
    journal_folder: str
    run: str
    stop_after: int | None = None

    def __call__(
        self, record_batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        journal = Journal(self.journal_folder)
        with contextlib.closing(
            _LazyConnection(self.tracker, self.transport)
        ) as connection:
            for record_batch in record_batches:
                receipts = []
                for row_index in range(len(record_batch)):
                    if connection.posts == self.stop_after:
                        break
                    # A body can take four times as much memory as a Python string, so decode one row at a time.
                    (batch,) = record_batch.slice(row_index, 1).to_pylist()
                    receipt = journal.receipt(
                        batch | {"run": self.run}, connection.post
                    )
                    receipts.append(
                        receipt
                        | {
                            "sent_at": datetime.datetime.fromisoformat(
                                receipt["sent_at"]
                            )
                        }
                    )
                yield pa.RecordBatch.from_pylist(receipts, schema=RECEIPT_SCHEMA)


class _LazyConnection:
    """Connects on first use. An error fails only the current request, and the next request reconnects."""

    def __init__(self, tracker: Tracker, transport: Transport):
        self._tracker = tracker
        self._transport = transport
        self._opened = contextlib.ExitStack()
        self._send = None
        self.posts = 0

    def post(self, batch: Mapping) -> dict:
        self.posts += 1
        receipt = {name: batch.get(name) for name in RECEIPT_SCHEMA.names}
        receipt["sent_at"] = datetime.datetime.now(datetime.UTC).isoformat()
        try:
            self._send = self._send or self._opened.enter_context(
                self._transport.connect(self._tracker)
            )
            return receipt | {
                "http_status": self._send(
                    self._tracker.authorized(batch["body"]), batch
                )
            }
        except Exception as exc:
            self.close()
            message = self._tracker.without_secrets(f"{type(exc).__name__}: {exc}")
            return receipt | {"error": textwrap.shorten(message, _MAX_MESSAGE_LENGTH)}

    def close(self) -> None:
        self._send = None
        # No requests are in flight at this point, so errors on close are safe to ignore.
        with contextlib.suppress(Exception):
            self._opened.close()
