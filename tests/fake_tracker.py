"""A fake transport that records posts in a folder and returns configured responses, without network access."""

import contextlib
import json
import sys
import time
from pathlib import Path
from unittest import mock

from pyspark import cloudpickle

from hitmill.delivery.transport import Sender, Tracker, Transport

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The token is a dummy value for tests.
TRACKER = Tracker("https://tracker.invalid", token='made-up "token"', connections=2)


class FakeTracker(Transport):
    """`responses` maps `(batch_no, attempt)` to an HTTP status, or to an exception to raise instead of posting."""

    def __init__(self, folder, responses=None):
        self.folder = Path(folder)
        self.answers = responses or {}
        self.folder.mkdir(exist_ok=True)

    @contextlib.contextmanager
    def connect(self, tracker):
        def send(payload, batch):
            response = self.answers.get((batch["batch_no"], batch["attempt"]), 200)
            if isinstance(response, BaseException):
                raise response
            (
                self.folder / f"{time.time_ns()}-{batch['file_id']}-{batch['batch_no']}"
            ).write_bytes(payload)
            return response

        yield send

    def posts(self):
        """Return the decoded payloads in the order they were received."""
        return [json.loads(path.read_bytes()) for path in sorted(self.folder.iterdir())]

    def urls(self):
        """Return the URL of every hit received."""
        return [hit["url"] for post in self.posts() for hit in post["requests"]]


@contextlib.contextmanager
def noted_chunks(folder):
    """Yield a list that is populated on exit with the distinct byte sizes of the payload chunks passed to delivery tasks."""

    class RecordingSender(Sender):
        def __call__(self, chunks):
            return super().__call__(
                (folder / str(chunk.nbytes)).touch() or chunk for chunk in chunks
            )

    folder.mkdir()
    sizes = []
    with mock.patch("hitmill.delivery.ledger.Sender", RecordingSender):
        yield sizes
    sizes.extend(int(path.name) for path in folder.iterdir())
