"""WARC archives of web pages: written by Spark's text writer, read back in splits.

A reader that starts in the middle of an archive can't tell a record from a page that quotes one.
So tasks first list where a record could begin and where its length says that the next one
begins. Only records on the chain of those links from the start of the file are real.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airshed.llm.tables import stored
from airshed.operators.joins import DEFAULT_BROADCAST_ROWS, broadcast_if_small

MAGIC = b"WARC/1.1\r\n"  # the first line of every record
BREAK = b"\n" + MAGIC  # what parts two candidate records; a header can't hold it
END = b"\r\n\r\n"  # after a header, and after a record
MIN_REVISIT = 100  # bytes of the smallest payload that is stored once and then referred to
BATCH_BYTES = 4_000_000  # of records that a task hands over at a time
_PAGE = "<urn:x-page:"
_RECORD = "file string, offset long, fields map<string,string>, http string, payload binary"


def with_first_copies(pages: DataFrame, min_bytes: int = MIN_REVISIT) -> DataFrame:
    """``page_id``, ``url``, ``html``, ``digest`` and, where other pages hold the same html, their smallest id ``first``."""
    page = pages.select(F.col("page_id").cast("long").alias("page_id"), "url",
                        F.coalesce("html", F.lit("")).alias("html")).withColumn("digest", F.sha2("html", 256))
    firsts = stored(page.where(F.octet_length("html") >= min_bytes).groupBy("digest")
                    .agg(F.min("page_id").alias("first"), F.count("*").alias("copies"))
                    .where("copies > 1").select("digest", "first"), "page-copies")
    return page.join(broadcast_if_small(firsts), "digest", "left")


def write_archives(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write a record for each row of ``pages`` (``page_id``, ``url``, ``html``) to archives under ``path``, one for each task.

    Of pages with equal html of 100 bytes or more, the one with the smallest id becomes a response;
    the others become revisits that refer to it. Rows that repeat that id too are responses,
    and so are all copies if none has an id. Null html counts as empty; other columns are ignored.
    ``date`` is the time of the crawl.
    """
    revisit = F.col("first").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.octet_length("html"), F.lit("\r\n\r\n"))
    block = F.concat(http, F.when(revisit, "").otherwise(F.col("html")))

    def urn(page_id: str) -> Column:
        return F.concat(F.lit(_PAGE), F.coalesce(F.col(page_id).cast("string"), F.lit("")), F.lit(">"))

    uri = F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    header = F.concat_ws(
        "\r\n", F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), urn("page_id")), F.lit(f"WARC-Date: {date}"),
        F.concat(F.lit("WARC-Target-URI: "), uri), F.concat(F.lit("WARC-Payload-Digest: sha256:"), "digest"),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), urn("first"))),
        F.when(revisit, "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length(block)))
    records = with_first_copies(pages).select(F.concat(F.lit(MAGIC.decode()), header, F.lit("\r\n\r\n"), block).alias("value"))
    records.write.option("lineSep", END.decode()).text(path)


def _fields(header: bytes) -> dict[str, str]:
    """The named fields of a header, names in lower case; a repeated one keeps all its values."""
    fields: dict[str, str] = {}
    for line in header.decode("utf-8", "replace").split("\r\n"):
        name, colon, value = line.partition(":")
        if colon:
            name = name.strip().lower()
            fields[name] = f"{fields[name]}, {value.strip()}" if name in fields else value.strip()
    return fields


def _extent(candidate: bytes) -> tuple[int, int] | None:
    """Where the block of a record starts and ends, counted from the end of its first line; None if it has no length."""
    start = candidate.find(END)
    length = _fields(candidate[:start]).get("content-length", "") if start >= 0 else ""
    return (start + len(END), start + len(END) + int(length)) if length.isascii() and length.isdigit() else None


def _splits(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple, Iterator[tuple[int, bytes]]]]:
    """The leading columns of each split, with its candidates: offset in the split and bytes after the first line."""
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))

    def placed(chunks: Iterator[tuple]) -> Iterator[tuple[int, bytes]]:
        at = 0
        for *_, content in chunks:
            whole = content
            if at == 0 and key[1] == 0:  # the file's first record has nothing before its first line
                yield 0, content.removeprefix(MAGIC) if content.startswith(MAGIC) else b""
            else:
                yield at - len(MAGIC), content
            at += len(whole) + len(BREAK)

    for key, chunks in groupby(rows, key=lambda row: row[:-1]):
        yield key, placed(chunks)


def _links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each candidate, the offset at which its chain leaves the split, and the last record before that."""
    for (file, split, file_size), candidates in _splits(batches):
        starts, follows, end = [], [], 0
        for at, candidate in candidates:
            extent = _extent(candidate)
            starts.append(at)
            follows.append(at + len(MAGIC) + extent[1] + len(END) if extent else None)
            end = at + len(MAGIC) + len(candidate)
        leaves: dict[int, tuple[int | None, int | None]] = {}
        for at, after in zip(reversed(starts), reversed(follows), strict=True):
            leaves[at] = leaves.get(after, (after, at) if after is not None and after >= end else (None, None))
        exits, lasts = zip(*(leaves[at] for at in starts), strict=True)
        n = len(starts)
        yield pa.RecordBatch.from_arrays(
            [pa.array([file] * n), pa.array([split] * n), pa.array([file_size] * n), pa.array([end + len(BREAK)] * n),
             pa.array(starts, pa.int64()), pa.array(exits, pa.int64()), pa.array(lasts, pa.int64())],
            ["file", "split", "file_size", "size", "at", "leaves", "last"])


def reachable(links: DataFrame) -> DataFrame:
    """The rows of ``links`` (``file``, ``at``, ``leaves``) at which the chain from offset 0 of their file enters a split.

    Pointer jumping: each round doubles the length of all jumps, so that a file of n splits
    takes about log2(n) rounds. Only candidates that another split leads to take part.
    """
    targets = links.select("file", F.col("leaves").alias("at")).distinct()
    entries = stored(links.where("at > 0").join(targets, ["file", "at"], "left_semi").unionByName(links.where("at = 0")), "split-entries")
    jumps = entries.select("file", "at", "leaves")
    reached = entries.where("at = 0").select("file", "at")
    known = reached.count()
    while True:
        further = reached.join(jumps, ["file", "at"]).select("file", F.col("leaves").alias("at"))
        further = further.join(entries, ["file", "at"], "left_semi")
        reached = stored(reached.union(further).distinct(), "reached")
        if (now := reached.count()) == known:
            return entries.join(reached, ["file", "at"], "left_semi")
        known = now
        ends = jumps.select("file", F.col("at").alias("leaves"), F.col("leaves").alias("far"))
        jumps = stored(jumps.join(ends, ["file", "leaves"]).select("file", "at", F.col("far").alias("leaves")), "jumps")


def _read(file: str, at: int, candidate: bytes, extent: tuple[int, int]) -> tuple:
    fields, http, payload = _fields(candidate[:extent[0]]), None, candidate[slice(*extent)]
    if fields.get("content-type", "").startswith("application/http"):
        head, _, payload = payload.partition(END)
        http = head.decode("utf-8", "replace")
    return file, at, fields, http, payload


def _in_batches(records: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
    """Records in batches of about ``BATCH_BYTES``, or one longer record."""
    held, size = [], 0
    for record in chain(records, [None]):
        if held and (record is None or size > BATCH_BYTES):
            file, offset, fields, http, payload = zip(*held, strict=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(file), pa.array(offset, pa.int64()),
                 pa.array([list(f.items()) for f in fields], pa.map_(pa.string(), pa.string())),
                 pa.array(http, pa.string()), pa.array(payload, pa.binary())], ["file", "offset", "fields", "http", "payload"])
            held, size = [], 0
        if record:
            held.append(record)
            size += len(record[-1]) + 500


def _walk(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, int, int, list[bytes], tuple[int, int] | None]]:
    """The records of each split from its first real one: file, offset, offset of the first piece, pieces, and extent.

    Bytes before the first real record, and a last record that goes on in the next split, come
    without an extent.
    """
    for (file, _, base, entry, owner), candidates in _splits(batches):
        record, first, pieces, extent, after = owner, None, [], None, entry
        for at, candidate in candidates:
            if base + at == after:
                if pieces:
                    yield file, record, first, pieces, extent
                record, first, pieces, extent = after, after, [candidate], _extent(candidate)
                after = record + len(MAGIC) + extent[1] + len(END)
            else:
                first = base + at if first is None else first
                pieces.append(candidate)
        if pieces:
            whole = extent and len(BREAK.join(pieces)) >= extent[1]
            yield file, record, first, pieces, extent if whole else None


def _whole_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return _in_batches(_read(file, record, BREAK.join(pieces), extent)
                       for file, record, _, pieces, extent in _walk(batches) if extent)


def _torn_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for file, record, first, pieces, extent in _walk(batches):
        if not extent:
            yield pa.RecordBatch.from_arrays([pa.array([file]), pa.array([record]), pa.array([first]),
                                              pa.array([BREAK.join(pieces)])], ["file", "offset", "place", "content"])


def _mended_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
    whole = ((*key, BREAK.join(piece[3] for piece in pieces)) for key, pieces in groupby(rows, key=lambda row: row[:2]))
    return _in_batches(_read(file, record, content, _extent(content)) for file, record, content in whole)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the uncompressed archives under ``path``: ``file``, ``offset``, header ``fields``, ``http`` and ``payload``.

    ``fields`` has names in lower case. ``http`` is the HTTP header of records that hold one, else
    null, and ``payload`` what follows it. Text that looks like a record inside a payload stays
    there. An archive whose chain of records doesn't end with the file is damaged, and raises
    ValueError. Archives are read twice, in splits; one record must fit in a task.
    """
    meta = F.col("_metadata")
    chunks = (spark.read.option("lineSep", BREAK.decode()).text(path)
              .select(meta.file_path.alias("file"), meta.file_block_start.alias("split"), meta.file_size.alias("file_size"),
                      F.col("value").cast("binary").alias("content")))
    links = stored(chunks.mapInArrow(
        _links, "file string, split long, file_size long, size long, at long, leaves long, last long"), "record-links")

    before = Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    splits = (links.groupBy("file", "split").agg(F.max("size").alias("size"), F.min("at").alias("first"))
              .withColumn("base", F.coalesce(F.sum("size").over(before), F.lit(0))))
    base = F.col("base")
    absolute = stored(links.drop("size").join(splits.select("file", "split", "base"), ["file", "split"]).select(
        "file", "split", "file_size", (F.col("at") + base).alias("at"), (F.col("leaves") + base).alias("leaves"),
        (F.col("last") + base).alias("last")), "record-chains")
    entries = stored(reachable(absolute).withColumnRenamed("at", "entry"), "true-entries")
    damaged = (absolute.select("file").distinct()
               .join(entries.where("leaves = file_size").select("file"), "file", "left_anti").count())
    if damaged:
        raise ValueError(f"{damaged} archives under {path} are damaged: their records don't lead to the end of the file")

    splits = stored(splits.join(entries.select("file", "split", "entry", "last"), ["file", "split"], "left")
                    .withColumn("owner", F.last("last", ignorenulls=True).over(before))
                    .select("file", "split", "base", "entry", "owner",
                            (F.col("entry").isNull() | (F.col("entry") > F.col("first") + base)).alias("torn")), "archive-splits")

    def walked(places: DataFrame) -> DataFrame:
        """The chunks of all splits in ``places``, each split's in their order."""
        rows = chunks.withColumn("nth", F.monotonically_increasing_id())
        columns = ["file", "split", "base", "entry", "owner", "content"]
        if places.count() <= DEFAULT_BROADCAST_ROWS:
            return rows.join(F.broadcast(places), ["file", "split"]).select(columns)
        return rows.join(places, ["file", "split"]).sortWithinPartitions("file", "split", "nth").select(columns)

    records = walked(splits).mapInArrow(_whole_records, _RECORD)
    torn = splits.where("torn").select("file").distinct()
    if torn.isEmpty():
        return records
    pieces = (walked(splits.join(torn, "file", "left_semi"))
              .mapInArrow(_torn_pieces, "file string, offset long, place long, content binary"))
    return records.union(pieces.repartition("file", "offset").sortWithinPartitions("file", "offset", "place")
                         .mapInArrow(_mended_records, _RECORD))


def page_digests(records: DataFrame) -> DataFrame:
    """What archives hold of each page: ``page_id``, size and SHA-256 of the payload, ``record_type``, ``refers_to``.

    A revisit has no payload of its own; its header tells size and digest.
    """
    revisit = F.col("fields")["warc-type"] == "revisit"

    def page(field: str) -> Column:
        return F.regexp_extract(F.col("fields")[field], f"{_PAGE}(-?[0-9]+)>", 1).try_cast("long")

    return records.select(
        page("warc-record-id").alias("page_id"),
        F.when(revisit, F.regexp_extract("http", "Content-Length: ([0-9]+)", 1).try_cast("long"))
        .otherwise(F.octet_length("payload").cast("long")).alias("payload_bytes"),
        F.when(revisit, F.substring_index(F.col("fields")["warc-payload-digest"], ":", -1))
        .otherwise(F.sha2("payload", 256)).alias("payload_digest"),
        F.col("fields")["warc-type"].alias("record_type"), page("warc-refers-to").alias("refers_to"))
