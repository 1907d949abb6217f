"""Making calls to an outside receiver inside a task: side by side, and each within its time limit."""

import time
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor, wait
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass
from http.client import HTTPConnection, HTTPException, HTTPSConnection
from typing import NamedTuple, Protocol
from urllib.parse import urlsplit


class Request(NamedTuple):
    request_id: str
    request_key: int
    attempt: int
    body: str


class Reply(NamedTuple):
    http_status: int | None
    response_body: str | None


class Outcome(NamedTuple):
    http_status: int | None
    response_body: str | None
    latency_ms: int


NO_REPLY = Reply(None, None)

Post = Callable[[Request, float], Reply]


class Receiver(Protocol):
    def connect(self) -> AbstractContextManager[Post]:
        """Open a client, as a function of a request and a time limit in seconds that several threads call.

        The function raises `OSError`, of which `TimeoutError` is a kind, if it gets no answer.
        """


@dataclass(frozen=True)
class HttpReceiver:
    """A real endpoint that takes JSON by POST. Connections are kept alive between calls."""

    url: str

    @contextmanager
    def connect(self) -> Iterator[Post]:
        idle: list[HTTPConnection] = []

        def post(request: Request, timeout: float) -> Reply:
            try:
                connection = idle.pop()
            except IndexError:
                connection = self._open(timeout)
            try:
                reply = self._exchange(connection, request, timeout)
            except (OSError, HTTPException) as failure:
                connection.close()
                raise (
                    failure
                    if isinstance(failure, OSError)
                    else ConnectionError(failure)
                )
            idle.append(connection)
            return reply

        try:
            yield post
        finally:
            for connection in idle:
                connection.close()

    def _open(self, timeout: float) -> HTTPConnection:
        address = urlsplit(self.url)
        if address.scheme not in ("http", "https"):
            raise ConnectionError(f"{self.url} is no HTTP address.")
        return (HTTPSConnection if address.scheme == "https" else HTTPConnection)(
            address.netloc, timeout=timeout
        )

    def _exchange(
        self, connection: HTTPConnection, request: Request, timeout: float
    ) -> Reply:
        headers = {
            "Content-Type": "application/json",
            "Idempotency-Key": request.request_id,
            "Delivery-Attempt": str(request.attempt),
        }
        target = urlsplit(self.url)._replace(scheme="", netloc="").geturl() or "/"
        deadline = time.monotonic() + timeout
        body = bytearray()
        connection.request("POST", target, request.body.encode(), headers)
        with connection.getresponse() as answer:
            # The socket's timeout covers one silence, so an answer that trickles in is cut off here.
            while piece := answer.read1():
                if time.monotonic() > deadline:
                    raise TimeoutError(f"No complete answer within {timeout} seconds.")
                body += piece
            return Reply(answer.status, body.decode(errors="replace"))


def send_requests(
    post: Post, requests: Sequence[Request], limit: float, at_once: int
) -> Iterator[list[Outcome]]:
    """The outcomes of the requests, in waves of `at_once` calls that each end within `limit` seconds.

    A later answer counts as none, whatever the client does, and a call that hangs is left behind.
    """

    def call(request: Request) -> Outcome:
        began = time.monotonic()
        try:
            reply = post(request, limit)
        except OSError:
            reply = NO_REPLY
        took = time.monotonic() - began
        return Outcome(*(reply if took <= limit else NO_REPLY), round(took * 1000))

    # Threads are started only when none is idle, so those that hang never hold up a later wave.
    threads = ThreadPoolExecutor(len(requests))
    try:
        for start in range(0, len(requests), at_once):
            calls = [
                threads.submit(call, request)
                for request in requests[start : start + at_once]
            ]
            in_time, _ = wait(calls, limit)
            yield [
                (
                    each.result()
                    if each in in_time
                    else Outcome(*NO_REPLY, round(limit * 1000))
                )
                for each in calls
            ]
    finally:
        threads.shutdown(wait=False)
