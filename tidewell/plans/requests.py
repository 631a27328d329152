"""Replaying a file-server request log against a served tree.

The log has one row per request (``request_id, route, path``) for three
routes: ``browse-folder`` lists a folder, ``download-file`` returns a
file's bytes, ``preview-file`` returns it as text.

Popular paths repeat often in a request log, so every job works on the
distinct sent paths first: each is resolved once on executors (Python),
the small table of answers is checkpointed to the shared folder so the
later steps read it instead of resolving again, each distinct target
folder is listed and each distinct target file read once, and the outcome
of every sent path is computed. Only then is the large request log joined,
once, to those outcomes on the sent path (null-safe); file contents are
attached last, by resolved path. AQE broadcasts the outcomes when they are
small and otherwise splits the skewed side, the requests for a popular path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewell.operators.joins import left_join_spreading_nulls
from tidewell.session import shared_root
from tidewell.sources import files as fs

BROWSE = "browse-folder"
DOWNLOAD = "download-file"
PREVIEW = "preview-file"


def _answers(requests: DataFrame, root: str, with_route: bool = False) -> DataFrame:
    """Distinct sent paths (and routes) resolved once: ``_sent[, route], resolved_path, kind, error``.

    Checkpointed, so the steps that follow read it rather than resolving
    the paths again; it holds one row per distinct path, not per request.
    """
    shared_root(requests.sparkSession)
    keys = [F.col("path").alias("_sent")] + ([F.col("route")] if with_route else [])
    sent = requests.select(*keys).distinct()
    return fs.resolve_paths(sent, root, path_col="_sent").checkpoint()


def _per_request(requests: DataFrame, outcomes: DataFrame, with_route: bool = False) -> DataFrame:
    """Each request joined to the outcome of its sent path (null-safe; a null path is the root)."""
    cond = F.col("path").eqNullSafe(F.col("_sent"))
    if with_route:
        outcomes = outcomes.withColumnRenamed("route", "_route")
        cond = cond & (F.col("route") == F.col("_route"))
    return requests.join(outcomes, cond, "inner")


def resolve_request_paths(requests: DataFrame, root: str) -> DataFrame:
    """``request_id, route, path, resolved_path, kind, error`` per request."""
    answers = _answers(requests, root)
    joined = _per_request(requests.select("request_id", "route", "path"), answers)
    return joined.select("request_id", "route", "path", "resolved_path", "kind", "error")


def _folder_listings(targets: DataFrame, root: str) -> DataFrame:
    """Children of each distinct resolved folder, or its error, keyed by ``resolved_path``."""
    listing = fs.list_directories(targets.select(F.col("resolved_path").alias("path")).distinct(), root)
    return listing.select(F.col("parent").alias("resolved_path"), "name", "is_directory", "is_symlink", "error")


def browse_requested_folders(requests: DataFrame, root: str) -> DataFrame:
    """One row per child of each browsed folder, or one error row per failed request.

    An empty folder answers with no rows; a file answers ``not_a_directory``.
    """
    browsed = requests.where(F.col("route") == BROWSE).select("request_id", "path")
    answers = _answers(browsed, root)
    good = answers.where(F.col("error").isNull() & (F.col("kind") == "dir"))
    children = good.select("_sent", "resolved_path").join(_folder_listings(good, root), "resolved_path", "inner").select(
        "_sent", "name", "is_directory", "is_symlink", "error"
    )
    failed = answers.where(F.col("error").isNotNull() | (F.col("kind") != "dir")).select(
        "_sent",
        F.lit(None).cast("string").alias("name"),
        F.lit(None).cast("boolean").alias("is_directory"),
        F.lit(None).cast("boolean").alias("is_symlink"),
        F.coalesce(F.col("error"), F.lit(fs.NOT_A_DIRECTORY)).alias("error"),
    )
    outcomes = children.unionByName(failed)
    return _per_request(browsed, outcomes).select("request_id", "path", "name", "is_directory", "is_symlink", "error")


def _file_payloads(answers: DataFrame, root: str, as_text: bool) -> DataFrame:
    """Read each distinct resolved file once; keyed by ``_file``."""
    targets = answers.where(F.col("error").isNull() & (F.col("kind") == "file")).select("resolved_path").distinct()
    data = fs.read_binary_files(targets.withColumnRenamed("resolved_path", "path"), root)
    if as_text:
        data = fs.decode_text(data)
    return data.withColumnRenamed("path", "_file").withColumnRenamed("error", "read_error").drop("name")


def _sent_name(path_col: str = "path"):
    """Last non-empty segment of the path as sent; null when there is none."""
    seg = F.regexp_extract(F.col(path_col), r"([^/]+)/*$", 1)
    return F.when(seg != "", seg)


def _file_error():
    return F.coalesce(
        F.col("error"),
        F.when(F.col("kind") == "dir", F.lit(fs.IS_DIRECTORY)),
        F.col("read_error"),
    )


def _with_files(requests: DataFrame, root: str, as_text: bool) -> DataFrame:
    """Each request with its resolved path and, where that is a file, what was read from it.

    Requests meet the narrow table of resolved paths first, so file contents are joined, and
    shuffled, only once. Requests that name no readable file have no key and are spread out.
    The planner knows the size of the paths, not of the files behind them, and would broadcast
    all contents through the driver: a merge join is asked for.
    """
    answers = _answers(requests, root)
    named = F.when(F.col("error").isNull() & (F.col("kind") == "file"), F.col("resolved_path"))
    contents = _file_payloads(answers, root, as_text).hint("merge")
    return left_join_spreading_nulls(_per_request(requests, answers), contents, [named], ["_file"], ["request_id"])


def download_requested_files(requests: DataFrame, root: str) -> DataFrame:
    """Exact bytes of each downloaded file: ``request_id, path, name, length, content, error``."""
    downloads = requests.where(F.col("route") == DOWNLOAD).select("request_id", "path")
    return _with_files(downloads, root, as_text=False).select(
        "request_id", "path", _sent_name().alias("name"), "length", "content", _file_error().alias("error"))


def preview_requested_files(requests: DataFrame, root: str) -> DataFrame:
    """Each previewed file as LF-normalized text: ``request_id, path, text, error``."""
    previews = requests.where(F.col("route") == PREVIEW).select("request_id", "path")
    return _with_files(previews, root, as_text=True).select("request_id", "path", "text", _file_error().alias("error"))


def answer_path_requests(requests: DataFrame, root: str) -> DataFrame:
    """Outcome of every request: ``request_id, route, status, error, entries, length``.

    ``entries`` counts a browsed folder's children; ``length`` is the byte
    count of a download or the character count of a preview. Outcomes are
    computed per distinct (path, route) and joined to the requests once.
    """
    answers = _answers(requests.select("route", "path"), root, with_route=True)
    ok = F.col("error").isNull()
    folders = answers.where(ok & (F.col("route") == BROWSE) & (F.col("kind") == "dir"))
    counts = _folder_listings(folders, root).groupBy("resolved_path").agg(
        F.count("name").alias("_entries"), F.max("error").alias("_list_error"))
    files = answers.where(ok & F.col("route").isin(DOWNLOAD, PREVIEW) & (F.col("kind") == "file")).groupBy(
        "resolved_path").agg(F.max(F.col("route") == PREVIEW).alias("previewed"))
    raw = fs.read_binary_files(files, root, "resolved_path", with_content=F.col("previewed"))
    decoded = F.col("content").cast("string")
    valid = F.is_valid_utf8(decoded)
    payloads = raw.select(
        F.col("path").alias("resolved_path"),
        F.col("length").alias("_raw_bytes"),
        F.when(valid, F.length(F.regexp_replace(decoded, "\r\n|\r", "\n"))).cast("bigint").alias("_chars"),
        F.coalesce(
            F.col("error"), F.when(F.col("content").isNotNull() & ~valid, F.lit(fs.INVALID_UTF8))
        ).alias("_text_error"),
        F.col("error").alias("_read_error"),
    )
    described = answers.join(counts, "resolved_path", "left").join(payloads, "resolved_path", "left")
    route = F.col("route")
    error = (
        F.when(
            route == BROWSE,
            F.coalesce(
                F.col("error"), F.when(F.col("kind") != "dir", F.lit(fs.NOT_A_DIRECTORY)), F.col("_list_error")
            ),
        )
        .when(
            route == DOWNLOAD,
            F.coalesce(F.col("error"), F.when(F.col("kind") == "dir", F.lit(fs.IS_DIRECTORY)), F.col("_read_error")),
        )
        .otherwise(
            F.coalesce(
                F.col("error"),
                F.when(F.col("kind") == "dir", F.lit(fs.IS_DIRECTORY)),
                F.col("_text_error"),
            )
        )
    )
    with_error = described.withColumn("_err", error)
    good = F.col("_err").isNull()
    outcomes = with_error.select(
        "_sent",
        "route",
        F.when(good, F.lit(200)).otherwise(F.lit(500)).alias("status"),
        F.col("_err").alias("error"),
        F.when(good & (route == BROWSE), F.coalesce(F.col("_entries"), F.lit(0)).cast("bigint")).alias("entries"),
        F.when(good & (route == DOWNLOAD), F.col("_raw_bytes"))
        .when(good & (route == PREVIEW), F.col("_chars"))
        .cast("bigint")
        .alias("length"),
    )
    joined = _per_request(requests.select("request_id", "route", "path"), outcomes, with_route=True)
    return joined.select("request_id", "route", "status", "error", "entries", "length")
