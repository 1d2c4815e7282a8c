"""Derive metadata and plain-text records from the responses of a web archive.

Each ``response`` record gives two records that refer to it: ``metadata`` with
the HTTP status and headers, title and links, and ``conversion`` with the text of
the page.  Their ids follow from the response's id, so a rerun makes the same
records.  Responses are independent: the job is one map, without a shuffle.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import html
import re
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linemill.llm.columns import only
from linemill.session import ship_package

HIDDEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|template|noscript|title)\b.*?(?:</\1\s*>|\Z)", re.S | re.I)
BREAK = re.compile(
    r"</?(?:address|article|aside|blockquote|br|dd|div|dl|dt|figcaption|footer|form|h[1-6]|header|hr|li|main|nav"
    r"|ol|p|pre|section|table|td|th|tr|ul)\b[^>]*>", re.I)
TAG = re.compile(r"</?[a-zA-Z!?][^>]*>")
TITLE, TITLE_END = re.compile(r"<title\b[^>]*>", re.I), re.compile("</title", re.I)
ANCHOR, HREF, BARE = re.compile(r"<a\b", re.I), re.compile(r"\bhref\s*=\s*", re.I), re.compile(r"[^\s>]+")
CHUNK = re.compile(rb"\s*([0-9a-fA-F]+)[^\r\n]*\r?\n")
CHARSET = re.compile(rb"""charset\s*=\s*["']?([\w.:-]+)""", re.I)
SPACE = re.compile(r"\s+")


def digest(data: bytes) -> str:
    """Labelled SHA-1 in base 32, as web archives write it."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def read_http(block: bytes) -> tuple[str, list[tuple[str, str]], bytes]:
    """Status line, headers and decoded body of an HTTP response."""
    head, _, body = block.partition(b"\r\n\r\n")
    status, *lines = head.decode("latin-1").split("\r\n")
    headers = [(n.strip(), v.strip()) for n, s, v in (x.partition(":") for x in lines) if s]
    named = {n.lower(): v.lower() for n, v in headers}
    if "chunked" in named.get("transfer-encoding", ""):
        parts, at = [], 0
        while size := CHUNK.match(body, at):
            length = int(size[1], 16)
            at = size.end() + length
            parts.append(body[size.end():at])
            if not length:
                break
        body = b"".join(parts) or body
    try:
        if "gzip" in named.get("content-encoding", ""):
            body = gzip.decompress(body)
        elif "deflate" in named.get("content-encoding", ""):
            body = zlib.decompress(body)
    except (OSError, EOFError, zlib.error):
        pass  # a broken or already decoded body is taken as it is
    return status, headers, body


def decode_page(body: bytes, content_type: str) -> str:
    """The body as text, by the charset of its header or of its first kilobyte."""
    named = CHARSET.search(content_type.encode("latin-1", "replace")) or CHARSET.search(body[:1024])
    try:
        return body.decode(named[1].decode() if named else "utf-8", "replace")
    except LookupError:
        return body.decode("utf-8", "replace")


def closed(page: str) -> int:
    """Where the last tag of a page ends; a tag that starts later never does."""
    return page.rfind(">") + 1


def page_title(page: str) -> str | None:
    start = TITLE.search(page, 0, closed(page))
    end = start and TITLE_END.search(page, start.end())
    return page[start.end():end.start()] if end else None


def page_links(page: str) -> Iterator[str]:
    """Targets of the links of a page, in one pass from tag to tag."""
    at, end, page = 0, -1, page + ">"  # a tag that is cut off ends with the page
    unclosed = set()  # quotation marks that don't occur again
    while tag := ANCHOR.search(page, at):
        at = tag.end()
        if end < at:  # else tags that never end would each search the rest of the page
            end = page.find(">", at)
        while href := HREF.search(page, at, end):
            at = href.end()
            mark = page[at]
            close = page.find(mark, at + 1) if mark in "\"'" and mark not in unclosed else -1
            if close >= 0:
                yield page[at + 1:close]
                at = close + 1
                break
            if mark in "\"'":
                unclosed.add(mark)
            if bare := BARE.match(page, at):
                yield bare[0]
                at = bare.end()
                break
        else:
            at = end


def page_text(page: str) -> str:
    """Visible text of a page, one line per block."""
    spaced = SPACE.sub(" ", HIDDEN.sub(" ", page))
    last = closed(spaced)
    plain = html.unescape(TAG.sub("", BREAK.sub("\n", spaced[:last])) + spaced[last:])
    return "\n".join(line for line in (SPACE.sub(" ", x).strip() for x in plain.split("\n")) if line)


def derive(source: dict[str, str], block: bytes) -> list[tuple[str, str, dict[str, str], str]]:
    """The metadata and the conversion record of one response."""
    status, headers, body = read_http(block)
    kind = next((v for n, v in headers if n.lower() == "content-type"), "")
    page, uri = decode_page(body, kind), source.get("WARC-Target-URI", "")
    is_page = "html" in kind.lower() or not kind
    title = page_title(page) if is_page else None
    fields = [("http-status", status), *((f"http-header-{n.lower()}", v) for n, v in headers),
              ("source-payload-digest", source.get("WARC-Payload-Digest") or digest(body))]
    if "WARC-Block-Digest" in source:
        fields.append(("source-block-digest", source["WARC-Block-Digest"]))
    if title is not None:
        fields.append(("title", html.unescape(title)))
    for link in dict.fromkeys(page_links(page) if is_page else ()):
        try:
            fields.append(("outlink", urljoin(uri, html.unescape(link))))
        except ValueError:
            fields.append(("outlink", link))
    described = "".join(f"{n}: {SPACE.sub(' ', v).strip()}\r\n" for n, v in fields)
    text = page_text(page) if is_page else page if kind.lower().startswith("text/") else ""

    made = []
    for kind, block_type, content in (("metadata", "application/warc-fields", described),
                                      ("conversion", "text/plain; charset=utf-8", text)):
        data = content.encode("utf-8", "replace")
        refers_to = source.get("WARC-Record-ID", "")
        name = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{refers_to} {kind}')}>"
        record = {
            "WARC-Type": kind, "WARC-Record-ID": name, "WARC-Refers-To": refers_to,
            "WARC-Target-URI": uri, "WARC-Date": source.get("WARC-Date", ""),
            "WARC-Refers-To-Target-URI": uri, "WARC-Refers-To-Date": source.get("WARC-Date", ""),
            "WARC-Block-Digest": digest(data), "Content-Type": block_type, "Content-Length": str(len(data))}
        made.append((name, kind, {n: v for n, v in record.items() if v}, data.decode()))
    return made


def derive_records(responses: DataFrame) -> DataFrame:
    """Two records for each response: ``record_id, warc_type, refers_to, headers, content``.

    ``responses`` has ``headers`` (the record's named fields, a map of strings)
    and ``block`` (the HTTP response, binary).  Records of other types are left
    out.  A null block is an empty response, which gives an empty text; null
    headers are none.  Repeated responses give repeated records.
    """
    ship_package(responses.sparkSession)

    def each(batches):
        for batch in batches:
            made = []
            for headers, block in zip(*(batch.column(c) for c in ("headers", "block"))):
                source = {n: v for n, v in headers.as_py() or () if v is not None}
                if source.get("WARC-Type", "response") == "response":
                    made += [(*r[:2], source.get("WARC-Record-ID"), *r[2:]) for r in derive(source, block.as_py() or b"")]
            ids, kinds, sources, fields, contents = zip(*made) if made else ((),) * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.string()), pa.array(kinds, pa.string()), pa.array(sources, pa.string()),
                 pa.array([list(f.items()) for f in fields], pa.map_(pa.string(), pa.string())),
                 pa.array(contents, pa.string())],
                names=["record_id", "warc_type", "refers_to", "headers", "content"])

    return only(responses, "headers", "block").mapInArrow(
        each, "record_id string, warc_type string, refers_to string, headers map<string,string>, content string")


def record_text(headers: Column, content: Column) -> Column:
    """A record as it stands in an archive file, without the two line ends after it."""
    fields = F.transform(F.map_entries(headers), lambda e: F.concat(e["key"], F.lit(": "), e["value"]))
    return F.concat(F.lit("WARC/1.1\r\n"), F.array_join(fields, "\r\n"), F.lit("\r\n\r\n"), content)


def write_warc(records: DataFrame, path: str) -> None:
    """Write records as archive files, one per task; fails if ``path`` exists."""
    (records.select(record_text(F.col("headers"), F.col("content")))
     .write.option("lineSep", "\r\n\r\n").text(path))
