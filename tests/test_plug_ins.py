"""Test the HTTP fetch and video plug-ins. Hosts are mocked, so no test opens a network connection."""

import io
from dataclasses import dataclass, field, replace
from unittest.mock import Mock
from urllib.error import HTTPError, URLError

import numpy as np
import pytest
from reeltrace.schemas import URL_LEDGER, Table
from reeltrace.sources import http
from tests.snapshots import media


def make_response(body, status=200, announced=None):
    response = type("Response", (io.BytesIO,), {})(body)
    response.status, response.headers = status, {
        "Content-Length": str(announced or len(body))
    }
    return response


@dataclass(frozen=True)
class FakeHttpHost(http.HttpTransfer):
    script: list = field(default_factory=list)
    seen: list = field(default_factory=list)

    def open(self, request):
        self.seen.append((request.full_url, request.get_header("Range")))
        result = self.script.pop(0)
        if isinstance(result, Exception):
            raise result
        return result


def test_interrupted_transfer_resumes_from_last_offset():
    host = FakeHttpHost(
        script=[
            make_response(b"ab", announced=5),
            URLError("reset"),
            make_response(b"cde", 206),
        ]
    )
    assert host("cdn.example/é a.mp4?x=%20") == (http.EXIT_OK, b"abcde")
    assert host.seen == [
        ("http://cdn.example/%C3%A9%20a.mp4?x=%20", byte_range)
        for byte_range in (None, "bytes=2-", "bytes=2-")
    ]


@pytest.mark.parametrize(
    ("script", "options", "expected"),
    [
        (
            [make_response(b"ab", announced=3), make_response(b"xyz")],
            {},
            (http.EXIT_OK, b"xyz"),
        ),
        (
            [make_response(b"ab", announced=3), TimeoutError(), TimeoutError()],
            {},
            (http.EXIT_NETWORK_FAILURE, b"ab"),
        ),
        ([HTTPError("", 404, "", None, None)], {}, (http.EXIT_SERVER_ERROR, b"")),
        ([make_response(b"ab")], {"total_seconds": 0}, (http.EXIT_TIMEOUT, b"ab")),
    ],
    ids=["host ignores the range", "three tries", "a refusal is final", "time limit"],
)
def test_transfer_outcomes(script, options, expected):
    assert FakeHttpHost(script=script, **options)("https://cdn.example/a") == expected
    assert not script


def test_http_client_resumes_and_applies_connect_and_read_timeouts(monkeypatch):
    responses = [
        b"HTTP/1.1 200 OK\r\nContent-Length: 5\r\n\r\nab",
        b"HTTP/1.1 206 Part\r\nContent-Length: 3\r\n\r\ncde",
    ]
    connect = Mock(**{"return_value.makefile.side_effect": map(io.BytesIO, responses)})
    monkeypatch.setattr("socket.create_connection", connect)
    assert http.HttpTransfer()("cdn.example/a.mp4") == (http.EXIT_OK, b"abcde")
    assert connect.call_args.args[
        1
    ] == 10 and connect.return_value.settimeout.call_args.args == (3,)
    assert b"Range: bytes=2-" in connect.return_value.sendall.call_args.args[0]


@pytest.mark.parametrize(
    "url", ["file:///etc/hostname", "", "/etc/hostname", "http://[broken/a"]
)
def test_rejects_non_http_and_malformed_urls(url):
    assert FakeHttpHost()(url) == (http.EXIT_BAD_URL, b"")


def make_y4m_video(images, scale=1, repeat=1, chroma_format="mono"):
    frames = (
        images.repeat(repeat, axis=0)
        .repeat(scale, axis=1)
        .repeat(scale, axis=2)
        .clip(0, 255)
        .astype(np.uint8)
    )
    _, height, width = frames.shape
    chroma_planes = b"\x80" * {"mono": 0, "420jpeg": width * height // 2}[chroma_format]
    header = f"YUV4MPEG2 W{width} H{height} C{chroma_format}\n".encode()
    return header + b"".join(
        b"FRAME\n" + frame.tobytes() + chroma_planes for frame in frames
    )
