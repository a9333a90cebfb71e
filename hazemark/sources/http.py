"""HTTP transport used by fetch tasks to call the paginated source API."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import cached_property
from typing import Protocol


class SourceError(Exception):
    """Raised when a request fails. The message is stored with the page, so it must not contain URLs or API keys."""


class Transport(Protocol):
    """Interface for sending a request. It is pickled to every task, so each task uses its own copy."""

    def get(self, path: str, parameters: Mapping[str, str], timeout_s: float) -> str:
        """Return the response body, or raise `SourceError` if the request fails."""


@dataclass
class HttpTransport:
    """HTTP transport with one keep-alive connection per task. Requires the `requests` package on the executors."""

    base_url: str
    api_key: str | None = field(default=None, repr=False)

    @cached_property
    def session(self):
        import requests

        session = requests.Session()
        if self.api_key:
            session.headers.update(
                {"X-API-Key": self.api_key, "Authorization": f"Bearer {self.api_key}"}
            )
        return session

    def get(self, path: str, parameters: Mapping[str, str], timeout_s: float) -> str:
        try:
            response = self.session.get(
                self.base_url.rstrip("/") + path, params=parameters, timeout=timeout_s
            )
        except OSError as exc:
            raise SourceError(type(exc).__name__) from None
        if not response.ok:
            raise SourceError(f"HTTP {response.status_code}")
        return response.content.decode("utf-8", errors="replace")
