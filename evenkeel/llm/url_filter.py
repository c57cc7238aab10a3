"""Allow or block URLs using host and path rules, indexed in sorted arrays of 64-bit digests.

Spark builds a sharded index, and each executor memory-maps one copy that all of its tasks share. Batches of URLs
are probed by binary search, and every hit is compared with the stored rule, so digest collisions cannot change a
verdict. The input table is not shuffled, so skewed hosts add no cost. Only if the index is too large to copy to the
executors are each URL's candidate rules shuffled by shard and probed there in the same way.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evenkeel.llm import files
from evenkeel.llm.batches import map_batches, find_runs, make_text_udf
from evenkeel.llm.tables import materialize, unique_column_name
from evenkeel.llm.words import ascii_lower
from evenkeel.storage import ScratchFolders, make_unique_path

ALLOW, BLOCK = "allow", "block"
MAX_INDEX_BYTES = 8 << 30
SHARD_BYTES = 64 << 20
ENTRY_BYTES = 24
# Number of salt values used to spread each shard's probes across tasks.
PROBE_SALTS = 16

DigestFn = Callable[[bytes], int]


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    max_index_bytes: int = MAX_INDEX_BYTES,
    digest: DigestFn = xxhash.xxh64_intdigest,
) -> DataFrame:
    """Add ``host``, ``path``, the best matching ``rule`` and its ``verdict`` to a DataFrame with a ``url`` column.

    ``rules`` has ``host``, ``path`` (empty or starting with a slash) and ``verdict`` (allow or block). A rule matches
    its host and all subdomains if its path is a prefix of the URL's path. The longest ``host + path`` wins; ties go to
    a blocking rule, then to the lexicographically last. Rules without a host or a valid verdict are ignored.

    If no rule matches, ``rule`` is null and the verdict is ``default``. A URL that is null or lacks ``://`` gets an
    empty host and path. Every row is kept and evaluated independently, regardless of length. If the index would exceed
    ``max_index_bytes``, it is probed in shared storage instead of being copied to the executors, with the same results.
    """
    rules = _normalize_rules(rules)
    entry_bytes = F.octet_length("host") + F.octet_length("rule") + 2 * ENTRY_BYTES
    n_bytes, path_lengths = rules.agg(
        F.coalesce(F.sum(entry_bytes), F.lit(0)), F.collect_set("path_length")
    ).first()
    parsed_df = pages.withColumns(parse_url_parts(F.col("url").cast("string")))
    match_col = unique_column_name(parsed_df, "found")
    spark = pages.sparkSession
    n_shards = n_bytes // SHARD_BYTES + 1
    if n_bytes <= max_index_bytes:
        # Executors added later also fetch these files, so they must exist for the lifetime of the session.
        shards = _write_index(
            rules, make_unique_path(spark, "url-rules"), n_shards, digest
        )
        for shard in filter(None, shards):
            spark.sparkContext.addFile(shard)
        match_udf = make_text_udf(
            partial(_match_longest_rules, shards, digest), "rule string, blocks boolean"
        )
        result_df = parsed_df.withColumn(match_col, match_udf("path", "host"))
    else:
        with ScratchFolders() as scratch_folders:
            shards = _write_index(rules, scratch_folders.new(spark), n_shards, digest)
            result_df = _probe_shards_distributed(
                parsed_df, shards, digest, path_lengths, match_col
            )
    is_blocked = F.col(match_col)["blocks"]
    verdict = F.when(is_blocked, BLOCK).when(~is_blocked, ALLOW).otherwise(default)
    return result_df.withColumns(
        {"rule": F.col(match_col)["rule"], "verdict": verdict}
    ).drop(match_col)


def parse_url_parts(url: Column) -> dict[str, Column]:
    """Extract the ASCII-lowercased ``host`` after the first ``://``, and the ``path`` up to any ``?`` or ``#``."""
    host, path = (
        F.regexp_extract(F.coalesce(url, F.lit("")), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    return {"host": ascii_lower(host), "path": path}


class DigestIndex:
    """Index over memory-mapped shards sorted by digest. An entry's shard is its digest modulo the shard count.

    An entry is a rule with its ``blocks`` flag, a host with the ``path_lengths`` of its rules, or both.
    """

    def __init__(self, shards: Sequence[pa.NativeFile | None], digest: DigestFn):
        self._shards = [
            None if shard is None else pa.ipc.open_file(shard).get_batch(0)
            for shard in shards
        ]
        self._digest = digest

    def look_up(self, keys: pa.Array, field: str, field_type: pa.DataType) -> pa.Array:
        """Return the value of ``field`` for each key, or null if the key is not in the index."""
        keys = pc.dictionary_encode(keys)
        digests = _compute_digests(keys.dictionary, self._digest)
        values, n_values = [pa.nulls(1, field_type)], 1
        value_idx = np.zeros(len(digests), np.int64)
        for shard_id, shard in enumerate(self._shards):
            if shard is None:
                continue
            shard_digests, key_idx = shard["digest"].to_numpy(), np.flatnonzero(
                digests % len(self._shards) == shard_id
            )
            pos, end = (
                np.searchsorted(shard_digests, digests[key_idx], side)
                for side in ("left", "right")
            )
            while (active := pos < end).any():
                key_idx, pos, end = key_idx[active], pos[active], end[active]
                is_match = pc.equal(
                    shard["key"].take(pos), keys.dictionary.take(key_idx)
                ).to_numpy(zero_copy_only=False)
                values.append(shard[field].take(pos[is_match]).cast(field_type))
                value_idx[key_idx[is_match]] = n_values + np.arange(is_match.sum())
                n_values, pos = n_values + is_match.sum(), pos + 1
        return pa.concat_arrays(values).take(value_idx).take(keys.indices)


def _compute_digests(keys: pa.Array, digest: DigestFn) -> np.ndarray:
    return np.fromiter(
        map(digest, keys.cast(pa.binary()).to_numpy(zero_copy_only=False)),
        np.uint64,
        len(keys),
    )


def _shard_for_key(key: str, n_shards: int, digest: DigestFn) -> Column:
    return make_text_udf(
        lambda texts: pa.array(_compute_digests(texts, digest) % n_shards, pa.int64()),
        "long",
    )(key)


def _normalize_rules(rules: DataFrame) -> DataFrame:
    host = ascii_lower(F.col("host"))
    path = F.coalesce("path", F.lit(""))
    path = F.when((path == "") | path.startswith("/"), path).otherwise(
        F.concat(F.lit("/"), path)
    )
    return rules.filter(
        host.rlike(r"\A[^/]+\z") & F.col("verdict").isin(ALLOW, BLOCK)
    ).select(
        host.alias("host"),
        F.concat(host, path).alias("rule"),
        F.length(path).alias("path_length"),
        (F.col("verdict") == BLOCK).alias("blocks"),
    )


def _write_index(
    rules: DataFrame, output_dir: str, n_shards: int, digest: DigestFn
) -> list[str | None]:
    """Write the index shards to a new directory and return their paths, with ``None`` for empty shards."""
    output_dir = files.qualify_path(rules.sparkSession, output_dir)
    hosts = rules.select(F.col("host").alias("key"), "path_length")
    keys = hosts.unionByName(
        rules.select(F.col("rule").alias("key"), "blocks"), allowMissingColumns=True
    )
    agg_exprs = F.max("blocks").alias("blocks"), F.collect_set("path_length").alias(
        "path_lengths"
    )

    def write_shard(shard: pa.Table) -> pa.Table:
        shard_id = shard["shard"][0].as_py()
        filename = files.unique_part_name(shard_id)
        digests = pa.array(_compute_digests(shard["key"].combine_chunks(), digest))
        shard = (
            shard.drop_columns("shard")
            .append_column("digest", digests)
            .sort_by("digest")
            .combine_chunks()
        )
        with files.create(f"{output_dir}/{filename}") as sink, pa.ipc.new_file(
            sink, shard.schema
        ) as writer:
            writer.write_table(shard)
        return pa.table({"shard": [shard_id], "name": [filename]})

    by_shard = (
        keys.groupBy("key")
        .agg(*agg_exprs)
        .withColumn("shard", _shard_for_key("key", n_shards, digest))
        .groupBy("shard")
    )
    filenames = dict(
        by_shard.applyInArrow(write_shard, "shard long, name string").collect()
    )
    return [
        f"{output_dir}/{filenames[shard_id]}" if shard_id in filenames else None
        for shard_id in range(n_shards)
    ]


def _match_longest_rules(
    shards: Sequence[str | None], digest: DigestFn, paths: pa.Array, hosts: pa.Array
) -> pa.StructArray:
    """Return the longest matching rule for each URL, or null if none matches.

    Looks up the rule path lengths for each host and its parent domains, then probes path prefixes of those lengths.
    """
    local_shards = [
        shard and pa.memory_map(SparkFiles.get(shard.rpartition("/")[2]))
        for shard in shards
    ]
    index = DigestIndex(local_shards, digest)
    paths = paths.cast(pa.string())
    domains = hosts.cast(pa.string())
    rows, candidates = np.arange(len(hosts)), []
    while len(rows):
        lengths = index.look_up(domains, "path_lengths", pa.list_(pa.int32()))
        domain_idx = pc.list_parent_indices(lengths).to_numpy()
        lengths = lengths.flatten().to_numpy()
        for length in np.unique(lengths).tolist():
            probe_idx = domain_idx[lengths == length]
            prefixes = pc.utf8_slice_codeunits(paths.take(rows[probe_idx]), 0, length)
            rules = pc.binary_join_element_wise(domains.take(probe_idx), prefixes, "")
            is_blocked = index.look_up(rules, "blocks", pa.bool_())
            candidates.append(
                pa.table(
                    {
                        "row": rows[probe_idx],
                        "size": pc.utf8_length(rules),
                        "blocks": is_blocked,
                        "rule": rules,
                    }
                )
            )
        parents = pc.list_slice(pc.split_pattern(domains, ".", max_splits=1), 1, 2)
        rows = rows[pc.list_parent_indices(parents).to_numpy()]
        domains = parents.flatten()
    if not candidates:
        return pa.nulls(
            len(hosts), pa.struct({"rule": pa.string(), "blocks": pa.bool_()})
        )
    ranked = (
        pa.concat_tables(candidates)
        .drop_null()
        .sort_by([(name, "descending") for name in candidates[0].column_names])
    )
    best_idx = find_runs(ranked["row"].to_numpy())[0]
    match_idx = np.full(len(hosts), -1)
    match_idx[ranked["row"].to_numpy()[best_idx]] = best_idx
    return (
        ranked.select(["rule", "blocks"])
        .take(pa.array(match_idx, mask=match_idx < 0))
        .to_struct_array()
        .combine_chunks()
    )


def _filter_matching_rules(
    shards: Sequence[str | None], digest: DigestFn, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the rows whose ``rule`` exists in their shard, adding its ``blocks`` flag. Input is sorted by ``shard``."""
    current_shard = index = None
    for candidates in (
        batch.slice(*run)
        for batch in batches
        for run in zip(*find_runs(batch["shard"].to_numpy()))
    ):
        if shard := shards[candidates["shard"][0].as_py()]:
            if shard != current_shard:
                current_shard = shard
                index = DigestIndex([files.open_memory_mapped(shard)], digest)
            is_blocked = index.look_up(
                candidates["rule"].cast(pa.string()), "blocks", pa.bool_()
            )
            yield candidates.drop_columns("shard").append_column(
                "blocks", is_blocked
            ).drop_null()


def _probe_shards_distributed(
    parsed_df: DataFrame,
    shards: Sequence[str | None],
    digest: DigestFn,
    path_lengths: list[int],
    match_col: str,
) -> DataFrame:
    """Shuffle the candidate rules for each distinct host and path by shard, and join the best match back."""
    label_counts = F.sequence(F.lit(1), F.size(F.split("host", r"\.")))
    domains = F.transform(
        label_counts,
        lambda count: F.call_function("substring_index", "host", F.lit("."), -count),
    )
    prefixes = F.array_distinct(
        F.transform(F.lit(path_lengths), lambda length: F.left("path", length))
    )
    candidates = (
        parsed_df.select("host", "path")
        .distinct()
        .withColumn("domain", F.explode(domains))
    )
    candidates = candidates.withColumn("start", F.explode(prefixes)).withColumn(
        "rule", F.concat("domain", "start")
    )
    candidates = candidates.select(
        "host",
        "path",
        "rule",
        _shard_for_key("rule", len(shards), digest).alias("shard"),
    )
    candidates = candidates.repartition(
        "shard", F.pmod(F.hash("host", "path"), F.lit(PROBE_SALTS))
    ).sortWithinPartitions("shard")
    schema = "host string, path string, rule string, blocks boolean"
    matches = map_batches(
        candidates,
        lambda batches: _filter_matching_rules(shards, digest, batches),
        schema,
    )
    best_matches = matches.groupBy("host", "path").agg(
        F.max(F.struct(F.length("rule").alias("size"), "blocks", "rule"))
    )
    join_keys = [
        unique_column_name(parsed_df, "judged_host"),
        unique_column_name(parsed_df, "judged_path"),
    ]
    join_condition = [
        F.col("host") == F.col(join_keys[0]),
        F.col("path") == F.col(join_keys[1]),
    ]
    # Materialize first: Spark only splits skewed join partitions if the other side is not an aggregate on the join keys.
    return parsed_df.join(
        materialize(best_matches.toDF(*join_keys, match_col), "url-matches"),
        join_condition,
        "left",
    ).drop(*join_keys)
