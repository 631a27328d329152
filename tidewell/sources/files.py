"""Directory trees as DataFrames: resolve, list, walk and read files under a served root.

The root is a POSIX folder mounted at the same place on every executor.
Paths in and out are relative to it and ``/``-separated; names are kept
byte for byte (no case folding or Unicode normalization). Bytes that are
no UTF-8 are written ``\\xe9``, and a backslash that would read like one
is written ``\\x5c``, so every name can be read back.

Filesystem calls run on executors inside ``mapInArrow``: each task takes
a batch of paths, works through them with ``os.lstat``/``os.scandir``
and file reads, and yields Arrow batches whose payload is capped by
bytes, so one task never holds more than a batch of file contents.

Failures are rows, not exceptions: a path that is missing, leaves the
root or has the wrong kind gets a null payload and an ``error`` code
(``not_found``, ``outside_root``, ``is_directory``, ``not_a_directory``,
``invalid_utf8``, ``unreadable`` where the job lacks the right to it or it
is no plain file), and the job goes on. Other failures, such as those of a
network drive, may pass: they end the task, which Spark then tries again.

Resolution rules (the same everywhere):

* the requested path is split on ``/``; empty and ``.`` segments are
  dropped and ``..`` removes the segment before it; a ``..`` with nothing
  to remove, or a leading ``/``, is ``outside_root``;
* links are then followed component by component: an absolute target,
  or a relative one that climbs above the root, is ``outside_root``;
  nothing at the end is ``not_found``.
"""

from __future__ import annotations

import errno
import os
import re
import stat
from collections import deque
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewell.session import local_path

NOT_FOUND = "not_found"
OUTSIDE_ROOT = "outside_root"
IS_DIRECTORY = "is_directory"
NOT_A_DIRECTORY = "not_a_directory"
INVALID_UTF8 = "invalid_utf8"
UNREADABLE = "unreadable"

# Payload bytes gathered before a batch of file contents is handed to Spark.
BATCH_BYTES = 32 * 1024 * 1024
BATCH_ROWS = 1024

RESOLVED_SCHEMA = T.StructType([
    T.StructField("resolved_path", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("error", T.StringType()),
])

LISTING_SCHEMA = T.StructType([
    T.StructField("parent", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("is_directory", T.BooleanType()),
    T.StructField("is_symlink", T.BooleanType()),
    T.StructField("error", T.StringType()),
])

FILE_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.BinaryType()),
    T.StructField("error", T.StringType()),
])


def split_request(path: str | None) -> tuple[list[str] | None, str | None]:
    """Lexically normalize a requested path into segments, or report ``outside_root``."""
    path = path or ""
    if path.startswith("/"):
        return None, OUTSIDE_ROOT
    parts: list[str] = []
    for seg in path.split("/"):
        if seg in ("", "."):
            continue
        if seg == "..":
            if not parts:
                return None, OUTSIDE_ROOT
            parts.pop()
        else:
            parts.append(seg)
    return parts, None


def shown_name(name: str) -> str:
    """A name as the file system calls give it, in the form that rows hold."""
    if "\\" not in name and name.isascii():
        return name
    marked = re.sub(r"\\(?=x(5c|[89a-f][0-9a-f]))", r"\\x5c", name)
    return os.fsencode(marked).decode("utf-8", "backslashreplace")


def stored_name(name: str) -> str:
    """The name for file system calls: the reverse of :func:`shown_name`."""
    if "\\" not in name:
        return name
    return os.fsdecode(re.sub(rb"\\x(5c|[89a-f][0-9a-f])", lambda m: bytes.fromhex(m[1].decode()), name.encode()))


def failure_code(error: OSError) -> str:
    """Code of a lasting failure; any other one is raised again."""
    if isinstance(error, PermissionError):
        return UNREADABLE
    if isinstance(error, (FileNotFoundError, NotADirectoryError)) or error.errno == errno.ENAMETOOLONG:
        return NOT_FOUND
    raise error


def spread(paths: DataFrame) -> DataFrame:
    """Deal rows out over tasks: a short path may stand for much file work."""
    return paths.repartition(int(paths.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def join_rel(parent: str, name: str) -> str:
    return f"{parent}/{name}" if parent else name


class TreeResolver:
    """Resolves paths under one root, following links without leaving it.

    One instance lives for a task; results are cached, since requests
    for popular paths repeat.
    """

    def __init__(self, root: str):
        self.root = os.path.abspath(local_path(root))
        self._cache: dict[tuple[str, ...], tuple[str | None, str | None, str | None]] = {}

    def _abs(self, parts: list[str]) -> str:
        return os.path.join(self.root, *map(stored_name, parts)) if parts else self.root

    def resolve_parts(self, parts: list[str]) -> tuple[str | None, str | None, str | None]:
        """``(resolved_path, kind, error)`` for normalized segments."""
        key = tuple(parts)
        hit = self._cache.get(key)
        if hit is None:
            hit = self._resolve(parts)
            if len(self._cache) < 100_000:
                self._cache[key] = hit
        return hit

    def resolve(self, path: str | None) -> tuple[str | None, str | None, str | None]:
        parts, err = split_request(path)
        if err:
            return None, None, err
        return self.resolve_parts(parts)

    def _resolve(self, parts: list[str]) -> tuple[str | None, str | None, str | None]:
        cur: list[str] = []
        pending: deque[str | tuple[str]] = deque(parts)
        # Links whose targets are being followed: one that leads back to itself never ends.
        following: set[str] = set()
        while pending:
            seg = pending.popleft()
            if isinstance(seg, tuple):
                following.discard(seg[0])
                continue
            if seg in ("", "."):
                continue
            if seg == "..":
                if not cur:
                    return None, None, OUTSIDE_ROOT
                cur.pop()
                continue
            here = self._abs(cur + [seg])
            try:
                st = os.lstat(here)
            except OSError as error:
                return None, None, failure_code(error)
            if stat.S_ISLNK(st.st_mode):
                if here in following:
                    return None, None, NOT_FOUND
                following.add(here)
                target = shown_name(os.readlink(here))
                if target.startswith("/"):
                    return None, None, OUTSIDE_ROOT
                pending.extendleft([(here,), *reversed(target.split("/"))])
                continue
            if any(isinstance(p, str) for p in pending) and not stat.S_ISDIR(st.st_mode):
                return None, None, NOT_FOUND
            cur.append(seg)
        mode = os.stat(self._abs(cur)).st_mode
        if not stat.S_ISDIR(mode) and not stat.S_ISREG(mode):
            return None, None, UNREADABLE  # opening a pipe would wait forever
        return "/".join(cur), "dir" if stat.S_ISDIR(mode) else "file", None

    def child(self, real_parent: str, entry: os.DirEntry) -> tuple[str | None, bool]:
        """Real location of a folder's child and whether it is (or leads to) a folder."""
        if not entry.is_symlink():
            return join_rel(real_parent, shown_name(entry.name)), entry.is_dir(follow_symlinks=False)
        parts = real_parent.split("/") if real_parent else []
        resolved, kind, err = self.resolve_parts(parts + [shown_name(entry.name)])
        if err:
            return None, False
        return resolved, kind == "dir"

    def read(self, real: str, with_content: bool) -> tuple[int, bytes | None]:
        """Length and, where wanted, content of a file."""
        with open(self._abs(real.split("/") if real else []), "rb") as fh:
            if not with_content:
                return os.fstat(fh.fileno()).st_size, None
            content = fh.read()
            return len(content), content


def _column(batch: pa.RecordBatch, name: str) -> list:
    return batch.column(batch.schema.get_field_index(name)).to_pylist()


def _to_batch(rows: dict[str, list], schema: T.StructType) -> pa.RecordBatch:
    arrow_types = {
        T.StringType: pa.string(), T.BooleanType: pa.bool_(), T.LongType: pa.int64(),
        T.BinaryType: pa.binary(), T.IntegerType: pa.int32(),
    }
    arrays = []
    for f in schema.fields:
        if isinstance(f.dataType, T.ArrayType):
            typ = pa.list_(pa.string())
        else:
            typ = arrow_types[type(f.dataType)]
        arrays.append(pa.array(rows[f.name], type=typ))
    return pa.RecordBatch.from_arrays(arrays, names=[f.name for f in schema.fields])


class _BatchWriter:
    """Accumulates output rows and emits Arrow batches capped by rows and payload bytes."""

    def __init__(self, schema: T.StructType):
        self.schema = schema
        self.rows: dict[str, list] = {f.name: [] for f in schema.fields}
        self.n = 0
        self.bytes = 0

    def add(self, payload_bytes: int = 0, **values) -> pa.RecordBatch | None:
        for f in self.schema.fields:
            self.rows[f.name].append(values.get(f.name))
        self.n += 1
        self.bytes += payload_bytes
        if self.n >= BATCH_ROWS or self.bytes >= BATCH_BYTES:
            return self.flush()
        return None

    def flush(self) -> pa.RecordBatch | None:
        if not self.n:
            return None
        out = _to_batch(self.rows, self.schema)
        self.rows = {f.name: [] for f in self.schema.fields}
        self.n = 0
        self.bytes = 0
        return out


# ---------------------------------------------------------------- resolve

def resolve_paths(df: DataFrame, root: str, path_col: str = "path") -> DataFrame:
    """Add ``resolved_path``, ``kind`` (``dir``/``file``) and ``error`` for each path."""
    in_schema = df.schema
    out_schema = T.StructType(in_schema.fields + RESOLVED_SCHEMA.fields)
    # Columns already named like the outputs are replaced.
    if any(f.name in in_schema.fieldNames() for f in RESOLVED_SCHEMA.fields):
        df = df.drop(*[f.name for f in RESOLVED_SCHEMA.fields])
        return resolve_paths(df, root, path_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        resolver = TreeResolver(root)
        for batch in batches:
            resolved = [resolver.resolve(p) for p in _column(batch, path_col)]
            extra = [
                pa.array([r[0] for r in resolved], pa.string()),
                pa.array([r[1] for r in resolved], pa.string()),
                pa.array([r[2] for r in resolved], pa.string()),
            ]
            yield pa.RecordBatch.from_arrays(
                batch.columns + extra, names=batch.schema.names + ["resolved_path", "kind", "error"]
            )

    return spread(df).mapInArrow(run, out_schema)


# ---------------------------------------------------------------- list

_WALK_FIELDS = [
    T.StructField("depth", T.IntegerType()),
    T.StructField("real_path", T.StringType()),
    T.StructField("ancestors", T.ArrayType(T.StringType())),
]
_WALK_SCHEMA = T.StructType(LISTING_SCHEMA.fields + _WALK_FIELDS)

# Entries one walk task may list below the folders it was handed before it
# hands the remaining subfolders on to the next, repartitioned level.
EXPAND_BUDGET = 20_000


def _list_folders(
    batches: Iterator[pa.RecordBatch],
    root: str,
    follow_links: bool,
    carry_walk: bool,
    max_depth: int | None = None,
    budget: int = 0,
) -> Iterator[pa.RecordBatch]:
    """List each folder of the batches.

    With ``carry_walk``, input rows carry the folder's real location, its
    depth and the real locations above it, and subfolders found are
    listed in this same task, breadth first, until it has listed
    ``budget`` entries. Each subfolder still unlisted then gives one more
    row, the only kind with ``ancestors``, for the next level. Links are
    not entered unless ``follow_links``, nor when they lead back to the
    real location of the listed folder or one above it; nothing is at
    ``max_depth``.
    """
    resolver = TreeResolver(root)
    writer = _BatchWriter(_WALK_SCHEMA)
    listed_here = 0
    found: deque[tuple] = deque()

    def folders() -> Iterator[tuple]:
        for batch in batches:
            paths = _column(batch, "path")
            if carry_walk:
                yield from zip(paths, *(_column(batch, c) for c in ("real_path", "depth", "ancestors")))
            else:
                yield from ((path, None, 0, []) for path in paths)
        while found and listed_here < budget:
            yield found.popleft()

    def left_over(path: str, real: str, depth: int, above: list[str]) -> pa.RecordBatch | None:
        return writer.add(path=path, real_path=real, depth=depth, ancestors=above)

    for listed, real, depth, ancestors in folders():
        listed = listed if listed is not None else ""
        err = None
        if not carry_walk:
            real, kind, err = resolver.resolve(listed)
            if err is None and kind != "dir":
                err = NOT_A_DIRECTORY
        if err is None:
            try:
                # Streamed, not materialized: one folder may hold a large share of all files.
                entries = os.scandir(resolver._abs(real.split("/") if real else []))
            except OSError as error:
                err = failure_code(error)
        if err:
            out = writer.add(parent=listed, error=err)
            if out is not None:
                yield out
            continue
        above = [*ancestors, real]
        child_depth = depth + 1
        deeper = carry_walk and (max_depth is None or child_depth < max_depth)
        with entries:
            for entry in entries:
                is_link = entry.is_symlink()
                child_real, is_dir = resolver.child(real, entry)
                listed_here += 1
                name = shown_name(entry.name)
                path = join_rel(listed, name)
                out = writer.add(
                    parent=listed,
                    name=name,
                    path=path,
                    is_directory=is_dir,
                    is_symlink=is_link,
                    depth=child_depth,
                    real_path=child_real,
                )
                if out is not None:
                    yield out
                if deeper and is_dir and (not is_link or (follow_links and child_real not in above)):
                    folder = (path, child_real, child_depth, above)
                    if listed_here < budget:
                        found.append(folder)
                    elif (out := left_over(*folder)) is not None:
                        yield out
    for folder in found:
        out = left_over(*folder)
        if out is not None:
            yield out
    last = writer.flush()
    if last is not None:
        yield last


def list_directories(dirs: DataFrame, root: str, path_col: str = "path") -> DataFrame:
    """One row per direct child of each listed folder (hidden and empty entries included).

    Columns ``parent, name, path, is_directory, is_symlink, error``.
    ``is_directory`` is true for folders and for links that resolve,
    inside the root, to a folder; links are not entered. A listed path
    that cannot be listed gives one row with the error and null entry.
    ``''`` and ``.`` list the root.
    """
    folders = dirs.select(F.col(path_col).alias("path"))

    def run(batches):
        return _list_folders(batches, root, follow_links=False, carry_walk=False)

    listed = spread(folders).mapInArrow(run, _WALK_SCHEMA)
    return listed.select(*LISTING_SCHEMA.fieldNames())


def walk_tree(
    spark: SparkSession,
    root: str,
    max_depth: int | None = None,
    follow_links: bool = False,
    with_real_path: bool = False,
    expand_budget: int = EXPAND_BUDGET,
) -> DataFrame:
    """Inventory a tree from its root, level by level across the cluster.

    Each level's folders are repartitioned over the cluster; a task lists
    its folders and keeps descending locally while it has listed fewer
    than ``expand_budget`` entries, then leaves the remaining subfolders
    to the next level. A small tree is thus walked in one or two jobs,
    and a large one still spreads out, no task listing much more than its
    budget beyond the folders it was handed. Levels are checkpointed to
    the shared checkpoint folder, which cuts lineage and lets a lost
    executor's work be redone from the last level rather than from the
    root. The walk ends when no folder is left to list, or at
    ``max_depth``.

    Links are listed but, unless ``follow_links``, never entered. When
    following, a link is entered unless its target is the real location
    of its own folder or of a folder above it, so loops end. Returns the
    listing columns plus ``depth`` (and ``real_path`` on request).
    """
    from tidewell.session import shared_root

    shared_root(spark)
    cols = LISTING_SCHEMA.fieldNames() + ["depth"] + (["real_path"] if with_real_path else [])
    frontier = spark.createDataFrame(
        [("", "", 0, [])],
        "path string, real_path string, depth int, ancestors array<string>",
    )
    levels: list[DataFrame] = []
    n_frontier = 1 if max_depth is None or max_depth > 0 else 0
    parallelism = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def run(batches):
        return _list_folders(
            batches, root, follow_links=follow_links, carry_walk=True, max_depth=max_depth, budget=expand_budget
        )

    while n_frontier:
        dealt = frontier.repartition(max(1, min(parallelism, n_frontier)))
        level = dealt.mapInArrow(run, _WALK_SCHEMA).checkpoint()
        levels.append(level.where("ancestors IS NULL"))
        frontier = level.where("ancestors IS NOT NULL").select("path", "real_path", "depth", "ancestors")
        n_frontier = frontier.count()

    if not levels:
        return spark.createDataFrame([], T.StructType([f for f in _WALK_SCHEMA.fields if f.name in cols]))
    out = levels[0].select(*cols)
    for level in levels[1:]:
        out = out.unionByName(level.select(*cols))
    return out


STAT_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("length", T.LongType()),
    T.StructField("modified_ns", T.LongType()),
    T.StructField("error", T.StringType()),
])


def stat_files(paths: DataFrame, root: str, path_col: str = "path") -> DataFrame:
    """Size and modification time of each path, read without opening it; links are not followed."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        resolver = TreeResolver(root)
        writer = _BatchWriter(STAT_SCHEMA)
        for batch in batches:
            for path in _column(batch, "path"):
                row = {}
                try:
                    found = os.lstat(resolver._abs(path.split("/")))
                    row = {"length": found.st_size, "modified_ns": found.st_mtime_ns}
                except OSError as error:
                    row = {"error": failure_code(error)}
                out = writer.add(path=path, **row)
                if out is not None:
                    yield out
        last = writer.flush()
        if last is not None:
            yield last

    return spread(paths.select(F.col(path_col).alias("path"))).mapInArrow(run, STAT_SCHEMA)


def path_bytes(path: Column) -> Column:
    """The exact bytes of a path as rows hold it, for names that are no UTF-8."""
    def exact(paths: pd.Series) -> pd.Series:
        return paths.map(lambda p: None if p is None else os.fsencode(stored_name(p)))

    return F.pandas_udf(exact, "binary")(path)


# ---------------------------------------------------------------- read

def read_binary_files(
    paths: DataFrame, root: str, path_col: str = "path", with_content: Column | None = None
) -> DataFrame:
    """Exact bytes of each requested file: ``path, name, length, content, error``.

    Links are followed inside the root. Folders give ``is_directory``;
    an empty file gives length 0 and empty content. The paths are dealt
    out over tasks first, however few partitions hold them. Where
    ``with_content`` is false, only the length is looked up.
    """
    wanted = F.lit(True) if with_content is None else with_content
    requested = paths.select(F.col(path_col).alias("path"), wanted.alias("wanted"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        resolver = TreeResolver(root)
        writer = _BatchWriter(FILE_SCHEMA)
        for batch in batches:
            for path, wanted in zip(_column(batch, "path"), _column(batch, "wanted")):
                name = path.rsplit("/", 1)[-1] if path is not None else None
                real, kind, err = resolver.resolve(path)
                length = content = None
                if err is None and kind == "dir":
                    err = IS_DIRECTORY
                if err is None:
                    try:
                        length, content = resolver.read(real, wanted)
                    except OSError as error:
                        err = failure_code(error)
                out = writer.add(
                    payload_bytes=len(content) if content else 0,
                    path=path, name=name, length=length, content=content, error=err,
                )
                if out is not None:
                    yield out
        last = writer.flush()
        if last is not None:
            yield last

    return spread(requested).mapInArrow(run, FILE_SCHEMA)


def decode_text(df: DataFrame, content: str = "content", text: str = "text") -> DataFrame:
    """Decode a binary column as UTF-8 with line ends normalized to LF, on the JVM.

    CRLF and lone CR become LF; a leading BOM stays as U+FEFF. Invalid
    UTF-8 gives null ``text`` and ``length`` and error ``invalid_utf8``.
    """
    raw = F.col(content).cast("string")
    valid = F.is_valid_utf8(raw)
    bad = F.col(content).isNotNull() & ~valid
    return (
        df.withColumn(text, F.when(valid, F.regexp_replace(raw, "\r\n|\r", "\n")))
        .withColumn("error", F.when(bad, F.lit(INVALID_UTF8)).otherwise(F.col("error")))
        .withColumn("length", F.when(bad, F.lit(None).cast("bigint")).otherwise(F.col("length")))
        .drop(content)
    )


def read_text_files(paths: DataFrame, root: str, path_col: str = "path") -> DataFrame:
    """Files as text: ``path, name, length, text, error``; see :func:`decode_text`."""
    return decode_text(read_binary_files(paths, root, path_col)).select(
        "path", "name", "length", "text", "error"
    )


def path_columns(df: DataFrame, path_col: str = "path") -> DataFrame:
    """Split ``/`` paths into ``parent`` ('' at the top), ``name`` and ``depth``."""
    p = F.col(path_col)
    parent = F.regexp_extract(p, r"(?s)^(.*)/[^/]*$", 1)
    name = F.substring_index(p, "/", -1)
    depth = F.size(F.split(p, "/", -1)).cast("int")
    return df.select(p.alias("path"), parent.alias("parent"), name.alias("name"), depth.alias("depth"))
