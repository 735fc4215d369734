"""Language models: the interface used by jobs, an HTTP client, and offline stubs."""

from fieldbrief.models.clients import HttpChatClient, Model, ModelClient, ModelError

__all__ = ["HttpChatClient", "Model", "ModelClient", "ModelError"]
