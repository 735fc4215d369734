"""Test doubles for model clients."""

import json
import uuid
from pathlib import Path

from fieldbrief.models import Model, ModelClient
from fieldbrief.models.stand_ins import build_chat_reply


class CallLog:
    """Records client requests on disk so that calls from any process are captured."""

    def __init__(self, folder: Path):
        self._folder = folder
        self._seen: set[Path] = set()

    def watch(self, client: ModelClient) -> ModelClient:
        folder = self._folder

        def recording_client(request: dict) -> object:
            (folder / uuid.uuid4().hex).write_text(json.dumps(request))
            return client(request)

        return recording_client

    def model(self, client: ModelClient) -> Model:
        return Model([self.watch(client)])

    def new(self) -> list[dict]:
        """Return the requests recorded since the previous call to this method."""
        new_paths = set(self._folder.iterdir()) - self._seen
        self._seen |= new_paths
        return [json.loads(path.read_text()) for path in new_paths]


def make_echo_client(fail_on: str | None = None) -> ModelClient:
    """Build a client that echoes the last message, or raises if it contains ``fail_on``."""

    def echo(request: dict) -> dict:
        prompt = request["messages"][-1]["content"]
        if fail_on is not None and fail_on in prompt:
            raise ConnectionError("endpoint down")
        return build_chat_reply(prompt)

    return echo
