"""Job outputs stored as numbered commits, so that a failed or replayed write is never visible.

Every write goes to a new folder ``page=<number / 64>/commit=<number>-<kind>-<token>`` and is visible
only once Spark has written the ``_SUCCESS`` marker. This avoids in-place overwrites, which would
delete the previous output before the new one is committed. Appends list only the latest pages,
regardless of history length. A dataset supports one writer at a time and any number of readers. A
writer deletes only the superseded folders that it created itself.
"""

import uuid
from collections.abc import Callable, Collection, Iterable, Iterator, Sequence
from itertools import islice
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, concat_ws, lit
from pyspark.sql.types import StringType, StructType

from rowtide.functions.names import quoted, to_storage_name
from rowtide.runtime.files import HadoopFolder

# Commit kinds: append, full overwrite and partition overwrite.
# FOLD is followed by a commit number and replaces its partitions only as far back as that commit.
ADD = "add"
FULL = "full"
PARTS = "parts"
FOLD = "fold"

PAGE_COMMITS = 64
# Compaction rewrites older rows only if their size in bytes is at most this multiple of newer ones.
REWRITE_RATIO = 2
# Append-only outputs are compacted after this many batches if their average file size is below this.
FOLD_AFTER, SMALL_FILE_BYTES = 24, 32 * 2**20

# Spark's placeholder for null in a partition folder name.
_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"

Rewrite = Callable[[DataFrame], DataFrame]


class Commit(NamedTuple):
    """A single write. Its token identifies the unit of work, such as a micro-batch."""

    number: int
    kind: str
    token: str

    @property
    def page(self) -> str:
        """The parent folder, which groups consecutive commits."""
        return f"page={self.number // PAGE_COMMITS:06d}"

    @property
    def folder(self) -> str:
        """The commit's folder, relative to its dataset."""
        return f"{self.page}/commit={self.number:08d}-{self.kind}-{self.token}"

    @property
    def since(self) -> int:
        """The number of the earliest commit that this one covers within its own partitions."""
        if self.kind.startswith(FOLD):
            return int(self.kind.removeprefix(FOLD))
        return self.number if self.kind == ADD else 0

    def part(self, name: str) -> str:
        """Return the folder of one of the commit's partitions."""
        return f"{self.folder}/{name}".rstrip("/")

    @classmethod
    def of(cls, path: str) -> "Commit":
        """Parse the commit from a path relative to its dataset."""
        number, kind, token = path.split("/")[1].removeprefix("commit=").split("-", 2)
        return cls(int(number), kind, token)


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so it can eliminate joins with it."""
    row = lit(None).cast(to_struct_type(schema)).alias("row")
    return spark.range(0).select(row).select("row.*").where("false")


def to_struct_type(schema: StructType | str) -> StructType:
    """Return the schema as a ``StructType``, parsing it if it is a DDL string."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def write_table(rows: DataFrame, path: str, by: Sequence[str] = ()) -> DataFrame:
    """Replace the dataset at ``path`` with ``rows`` and read it back."""
    dataset = Dataset(rows.sparkSession, path, rows.schema, by=by)
    dataset.replace(rows)
    return dataset.read()


class Dataset:
    """Rows with a declared schema, stored in commits.

    ``by`` lists the columns that partition each commit into sub-folders, such as
    ``by_sink_table=dim_brand``. The columns also stay in the files, because a folder name cannot
    represent every string. The first ``part_depth`` levels, by default all, define a partition
    (*part*): the unit that ``replace_parts`` replaces. Rows are rebalanced by the partition columns
    to produce well-sized files; ``gather=False`` skips that shuffle. Files are sorted by
    ``sorted_by``.

    A write whose ``token`` was recently committed is skipped, which makes replays idempotent.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        *,
        by: Sequence[str] = (),
        part_depth: int | None = None,
        sorted_by: Sequence[str] = (),
        file_format: str = "parquet",
        gather: bool = True,
    ):
        if set(path) & set("*?[]{}"):
            raise ValueError(
                f"Spark would read {path!r} as a pattern, not as one folder"
            )
        self.spark = spark
        self.schema = to_struct_type(schema)
        self._folder = HadoopFolder(spark, path)
        self._by = tuple(by)
        self._part_depth = part_depth or len(by)
        self._sorted_by = tuple(sorted_by)
        self._format = file_format
        self._gather = gather
        self._made_here: set[Commit] = set()
        self._pages_made_here: set[str] = set()

    def append(self, rows: DataFrame, token: str | None = None) -> bool:
        """Append rows. Returns whether anything was written."""
        if token and self.has(token):
            return False
        self._commit(self._gathered(rows), ADD, token)
        return True

    def replace(self, rows: DataFrame, token: str | None = None) -> bool:
        """Replace all rows. Returns whether anything was written."""
        if token and self.has(token):
            return False
        self._supersede(self._gathered(rows), FULL, token)
        return True

    def replace_parts(self, rows: DataFrame, also: Iterable[str] = ()) -> None:
        """Replace the partitions present in ``rows``, and those in ``also`` even if left empty."""
        self._supersede(self._gathered(rows), PARTS, None, also)

    def compact(
        self, merge: Rewrite, after: int = 1, merge_newer: Rewrite | None = None
    ) -> None:
        """Once ``after`` appends have accumulated, rewrite the affected partitions using ``merge``.

        Other partitions are not read. If ``merge_newer`` can merge the newer commits separately,
        much larger older commits are also left untouched. Write amplification and the number of
        commits per partition then grow logarithmically.
        """
        recent = list(islice(self._newest_first(), after + 1))
        if len(recent) <= after or any(commit.kind != ADD for commit in recent[:after]):
            return
        appended_parts = {
            part: commits
            for part, commits in self.parts().items()
            if commits[-1].kind == ADD
        }
        since = self._worth_rewriting(appended_parts) if merge_newer else 0
        folders = [
            c.part(part)
            for part, commits in appended_parts.items()
            for c in commits
            if c.number >= since
        ]
        if all(commits[0].number >= since for commits in appended_parts.values()):
            rows = merge(self.load(folders))
            kind = PARTS if self._by else FULL
        else:
            rows = merge_newer(self.load(folders))
            kind = f"{FOLD}{since}"
        if self._sorted_by:
            # Disjoint ranges per file let filters on the sort columns skip most files entirely.
            rows = rows.repartitionByRange(*self._by, *self._sorted_by)
        else:
            rows = rows.hint("rebalance", *self._by)
        self._supersede(rows, kind, None, appended_parts)

    def read(
        self, *, without: str | None = None, parts: Collection[str] | None = None
    ) -> DataFrame:
        """Read the current rows, optionally ignoring commits with the token ``without``."""
        commits = self.commits(without)
        if parts is None and all(commit.kind == ADD for commit in commits[1:]):
            return self.load([commit.folder for commit in commits])
        return self.load(self._held_folders(without, parts))

    def load(self, folders: Sequence[str]) -> DataFrame:
        """Read the rows in the given commit or partition folders."""
        if not folders:
            return create_empty_df(self.spark, self.schema)
        reader = self.spark.read.format(self._format).schema(self.schema)
        paths = [f"{self._folder.path}/{folder}" for folder in folders]
        return reader.option("recursiveFileLookup", "true").load(paths)

    def size(self, folders: Iterable[str]) -> int:
        """Return the total size in bytes of the given commit or partition folders."""
        return sum(self._folder.usage(folder).bytes for folder in folders)

    def written(self, token: str) -> DataFrame:
        """Read the rows written by recent commits with the given token."""
        return self.load(
            [commit.folder for commit in self._recent() if commit.token == token]
        )

    def has(self, token: str) -> bool:
        """Check for a recent commit of the token or, for ``<run>.<batch>``, of a later batch."""
        run_id, batch_id = _parse_commit_token(token)
        recent = (_parse_commit_token(commit.token) for commit in self._recent())
        return any(
            other_run_id == run_id and other_batch_id >= batch_id
            for other_run_id, other_batch_id in recent
        )

    def last(self, without: str | None = None) -> Commit | None:
        """Return the latest commit, if there is one."""
        return next(self._newest_first(without), None)

    def commits(self, without: str | None = None) -> list[Commit]:
        """Return the commits starting from the last full overwrite, oldest first."""
        commits = []
        for commit in self._newest_first(without):
            commits.append(commit)
            if commit.kind == FULL:
                break
        return commits[::-1]

    def parts(self, without: str | None = None) -> dict[str, list[Commit]]:
        """Map each partition's commit-relative path to the commits containing its current rows."""
        commits_by_part: dict[str, list[Commit]] = {}
        for path in self._part_folders(self.commits(without)):
            commit, part = Commit.of(path), "/".join(path.split("/")[2:])
            retained_commits = [
                c for c in commits_by_part.get(part, ()) if c.number < commit.since
            ]
            commits_by_part[part] = [*retained_commits, commit]
        return commits_by_part

    def parts_of(self, rows: DataFrame) -> set[str] | None:
        """Return the partitions that ``rows`` belong to, or None (all data) if unpartitioned."""
        if not self._by:
            return None
        path_segments = [
            concat(
                lit(f"by_{name}="),
                coalesce(
                    _format_partition_value(rows, name), lit(_NULL_PARTITION_VALUE)
                ),
            )
            for name in self._by[: self._part_depth]
        ]
        return {
            part
            for (part,) in rows.select(concat_ws("/", *path_segments))
            .distinct()
            .collect()
        }

    def revision(self, token: str) -> int:
        """Return a strictly increasing revision for the token's write, stable across replays."""
        last_commit = self.last(without=token)
        return last_commit.number + 1 if last_commit else 1

    def location(self, commit: Commit, part: str = "") -> str:
        """Return the path of a commit or one of its partitions, for tools that read plain files."""
        return f"{self._folder.path}/{commit.part(part)}"

    def superseded(self) -> list[str]:
        """List the sub-folders that contain no current rows and that an operator may delete."""
        return self._unneeded(self._attempts("page=*"))

    def _unneeded(self, candidates: Collection[Commit]) -> list[str]:
        if not candidates or not (current := self.commits()):
            return []
        live_folders = set(self._held_folders())
        live_commits = {current[0], *map(Commit.of, live_folders)}
        stale_commit_folders = [
            c.folder
            for c in sorted(candidates)
            if c not in live_commits and c < current[-1]
        ]
        part_folders = self._part_folders(live_commits.intersection(candidates))
        return stale_commit_folders + [
            folder for folder in part_folders if folder not in live_folders
        ]

    def _worth_rewriting(self, parts: dict[str, list[Commit]]) -> int:
        """Return the first commit number to compact: all appends, then commits not much larger."""
        folders_by_commit: dict[Commit, list[str]] = {}
        for part, commits in parts.items():
            for commit in commits:
                folders_by_commit.setdefault(commit, []).append(commit.part(part))
        since = max(folders_by_commit).number
        newer_bytes = 0
        for commit in sorted(folders_by_commit, reverse=True):
            commit_bytes = self.size(
                [commit.folder] if commit.kind == ADD else folders_by_commit[commit]
            )
            must_rewrite = commit.number >= since or (
                commit.kind == ADD and commit != min(folders_by_commit)
            )
            if not must_rewrite and commit_bytes > REWRITE_RATIO * newer_bytes:
                break
            since = min(since, commit.since)
            newer_bytes = newer_bytes + commit_bytes
        return since

    def _held_folders(
        self, without: str | None = None, parts: Collection[str] | None = None
    ) -> list[str]:
        return [
            commit.part(part)
            for part, commits in self.parts(without).items()
            if parts is None or part in parts
            for commit in commits
        ]

    def _part_folders(self, commits: Iterable[Commit]) -> list[str]:
        selected_commits = set(commits)
        return [
            path
            for page in sorted({commit.page for commit in selected_commits})
            for path in self._folder.find(
                f"{page}/commit=*" + "/by_*" * self._part_depth
            )
            if Commit.of(path) in selected_commits
        ]

    def _attempts(self, page: str) -> list[Commit]:
        return [Commit.of(path) for path in self._folder.find(f"{page}/commit=*")]

    def _newest_first(self, without: str | None = None) -> Iterator[Commit]:
        """Yield the completed commits, newest first, listing each page lazily."""
        for page in reversed(self._folder.find("page=*")):
            completed_commits = map(
                Commit.of, reversed(self._folder.find(f"{page}/commit=*/_SUCCESS"))
            )
            yield from (
                commit for commit in completed_commits if commit.token != without
            )

    def _recent(self) -> Iterator[Commit]:
        return islice(self._newest_first(), PAGE_COMMITS)

    def _gathered(self, rows: DataFrame) -> DataFrame:
        # Adaptive query execution splits skewed partitions across multiple tasks.
        return rows.hint("rebalance", *self._by) if self._by and self._gather else rows

    def _supersede(
        self,
        rows: DataFrame,
        kind: str,
        token: str | None,
        empty_parts: Iterable[str] = (),
    ) -> None:
        # Folders superseded by this write may still have readers, so keep them until the next one.
        stale_folders = self._unneeded(self._made_here)
        self._commit(rows, kind, token, empty_parts)
        self._free(stale_folders)

    def _commit(
        self,
        rows: DataFrame,
        kind: str,
        token: str | None,
        empty_parts: Iterable[str] = (),
    ) -> None:
        pages = self._folder.find("page=*")
        attempts = next(filter(None, map(self._attempts, reversed(pages))), None)
        commit = Commit(
            attempts[-1].number + 1 if attempts else 1, kind, token or uuid.uuid4().hex
        )
        if commit.page not in pages:
            self._pages_made_here.add(commit.page)
        for part in empty_parts:
            self._folder.make(commit.part(part))
        partition_columns = {
            f"by_{name}": _format_partition_value(rows, name) for name in self._by
        }
        output_df = rows.withColumns(partition_columns).selectExpr(
            *map(quoted, self.schema.names), *partition_columns
        )
        if self._sorted_by:
            output_df = output_df.sortWithinPartitions(
                *partition_columns, *self._sorted_by
            )
        (
            output_df.write.format(self._format)
            .partitionBy(*partition_columns)
            .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
            .mode("append")
            .save(self.location(commit))
        )
        self._made_here.add(commit)

    def _free(self, folders: Collection[str]) -> None:
        """Delete folders of this writer's commits, and any pages it created that become empty."""
        for folder in folders:
            self._folder.remove(folder)
        self._made_here = {
            commit for commit in self._made_here if commit.folder not in folders
        }
        for page in self._pages_made_here & {
            Commit.of(folder).page for folder in folders
        }:
            if not self._folder.find(f"{page}/*"):
                self._folder.remove(page)


class AppendOnlyDataset(Dataset):
    """An append-only streaming output that compacts its small files, rewriting each at most once.

    Only the running job's batches are compacted, since it may delete only its own folders.
    """

    _gathered_last: Sequence[str] = ()

    def append(self, rows: DataFrame, token: str | None = None) -> bool:
        if token and not self.has(token):
            self._gather_small_files()
        return super().append(rows, token)

    def _gather_small_files(self) -> None:
        recent = islice(self._newest_first(), FOLD_AFTER)
        batches = [
            commit
            for commit in recent
            if commit.kind == ADD and commit in self._made_here
        ]
        if len(batches) < FOLD_AFTER:
            return
        folders = [commit.folder for commit in batches]
        usages = [self._folder.usage(folder) for folder in folders]
        if sum(usage.bytes - SMALL_FILE_BYTES * usage.files for usage in usages) < 0:
            rows = self.load(folders).hint("rebalance", *self._by)
            self._commit(rows, f"{FOLD}{batches[-1].number}", None)
            self._free(self._gathered_last)
            self._gathered_last = folders


def _parse_commit_token(token: str) -> tuple[str, int]:
    run_id, _, batch_id = token.rpartition(".")
    return (
        (f"{run_id}.", int(batch_id)) if run_id and batch_id.isdecimal() else (token, 0)
    )


def _format_partition_value(rows: DataFrame, name: str) -> Column:
    """Format a column's value for use in a partition folder name."""
    if isinstance(rows.schema[name].dataType, StringType):
        return to_storage_name(name)
    return col(name).cast("string")
