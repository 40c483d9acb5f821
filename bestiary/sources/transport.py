"""HTTP GET requests over persistent connections."""

import gzip
import threading
import time
from collections.abc import Callable
from email.utils import mktime_tz, parsedate_tz
from http.client import HTTPConnection, HTTPException, HTTPResponse, HTTPSConnection
from typing import NamedTuple
from urllib.parse import urljoin, urlsplit

_HEADERS = {
    "Accept": "application/json",
    "Accept-Encoding": "gzip",
    "User-Agent": "bestiary",
}
_CONNECTION_CLASSES = {"http": HTTPConnection, "https": HTTPSConnection}
_REDIRECTS = {301, 302, 303, 307, 308}
_MAX_REDIRECTS = 10


class TransportResponse(NamedTuple):
    """The status, body and ``Retry-After`` delay of an HTTP response."""

    status: int
    body: str
    retry_after_seconds: float = 0


# Takes a URL and a timeout in seconds. Returns the fields of a TransportResponse, or raises if there is no response.
Transport = Callable[[str, float], tuple]


class HttpTransport:
    """The default transport. Keeps one connection per thread and host. HTTP error statuses are returned, not raised."""

    def __init__(self) -> None:
        self._open: dict[tuple, HTTPConnection] = {}

    def __call__(self, url: str, timeout_seconds: float) -> TransportResponse:
        for _ in range(_MAX_REDIRECTS + 1):
            response, body = self._get(url, timeout_seconds)
            if response.status not in _REDIRECTS or not response.getheader("Location"):
                body = (
                    gzip.decompress(body)
                    if response.getheader("Content-Encoding") == "gzip"
                    else body
                )
                retry_after_seconds = _parse_retry_after(
                    response.getheader("Retry-After", "")
                )
                return TransportResponse(
                    response.status,
                    body.decode("utf-8-sig", "replace"),
                    retry_after_seconds,
                )
            url = urljoin(url, response.getheader("Location"))
        raise HTTPException(f"more than {_MAX_REDIRECTS} redirects")

    def close(self) -> None:
        """Close the connections of all threads."""
        for connection in self._open.values():
            connection.close()

    def _get(self, url: str, timeout_seconds: float) -> tuple[HTTPResponse, bytes]:
        scheme, host, path, query, _ = urlsplit(url)
        if scheme not in _CONNECTION_CLASSES:
            raise HTTPException(f"not an HTTP URL: {url}")
        key = (threading.get_ident(), scheme, host)
        is_reused = key in self._open
        if not is_reused:
            self._open[key] = _CONNECTION_CLASSES[scheme](host, timeout=timeout_seconds)
        try:
            self._open[key].request(
                "GET", f"{path or '/'}?{query}".removesuffix("?"), headers=_HEADERS
            )
            response = self._open[key].getresponse()
            return response, response.read()
        except (OSError, HTTPException) as error:
            self._open.pop(key).close()
            # The server may close an idle connection at any time, so retry on a new one.
            if is_reused and isinstance(error, ConnectionError):
                return self._get(url, timeout_seconds)
            raise


def _parse_retry_after(retry_after: str) -> float:
    """Parse a ``Retry-After`` header, given as seconds or an HTTP date, into a delay in seconds."""
    if retry_after.isdecimal():
        return float(retry_after)
    date = parsedate_tz(retry_after)
    return max(mktime_tz(date) - time.time(), 0) if date else 0
