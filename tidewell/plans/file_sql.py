"""Reference SQL for the file jobs that can be stated over the stored tables alone.

For DuckDB, with ``file_objects`` registered as a view. Jobs that follow
links on a real tree have no SQL statement; their tests compare them with
the operating system's own resolution.
"""

PATH_COLUMNS = """SELECT path,
       regexp_extract(path, '^(.*)/[^/]*$', 1) AS parent,
       regexp_extract(path, '([^/]*)$', 1) AS name,
       CAST(length(path) - length(replace(path, '/', '')) + 1 AS INTEGER) AS depth
FROM file_objects"""

FOLDER_SIZES = """SELECT d.path, count(*) FILTER (o.kind = 'dir') AS folders, count(*) FILTER (o.kind = 'file') AS files,
       coalesce(sum(octet_length(o.content)) FILTER (o.kind = 'file'), 0)::BIGINT AS bytes,
       max(o.modified_at) FILTER (o.kind = 'file') AS last_modified
FROM (SELECT path FROM file_objects WHERE kind = 'dir' UNION ALL SELECT '') d
LEFT JOIN file_objects o ON d.path = '' OR starts_with(o.path, d.path || '/')
GROUP BY d.path"""
