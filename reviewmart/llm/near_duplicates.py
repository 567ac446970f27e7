"""Near-duplicate documents by the Jaccard similarity of their word n-grams (shingles).

Documents first meet by prefix filtering: sets similar enough differ in at most D
shingles, so of the D + 1 shingles that each shows first in a common order, one is
equal.  This happens within bands of set size.  Parity sketches then rule out most
pairs that met by chance: a shingle flips the bit that its hash names, so two sketches
differ in at most as many bits as the sets differ in shingles.  The whole sets decide.
In the code, a block is such a shown shingle.

Shingles that many documents share come last in the order in which blocks are
shown.  A common passage thus brings no documents together that have enough other text.

Documents that meet are first compared with one of their block.  Those still apart are
compared pair by pair in small blocks; in large ones their components meet again on what they have in
other ways than the block's most central document, and documents of components that met are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewmart.llm.components import connected_components, members as placed_by
from reviewmart.llm.hashing import mix, run_hashes, text_slices, word_hashes
from reviewmart.llm.packed import bucket_count, deal, gathered
from reviewmart.llm.tables import one_row_per_id, written

#: So many of the most frequent shingles count as common; tasks hold them, 8 bytes each.
MOST_COMMON = 1 << 20
#: So often at most each document is compared with one other that shows an equal block, before those still apart meet on their differences.
PIVOT_TURNS = 3
#: A turn that links fewer pairs than this share of the documents is the last of them.
LEAST_PROGRESS = 0.01
#: Documents of blocks with at most so many are compared pair by pair, which costs each a bounded number of comparisons; others meet on their differences.
SMALL_BLOCK = 32


def shingle_sets(texts: list[bytes], words: int) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's runs of ``words`` words, A-Z lower-cased.

    A text with fewer words has its whole sequence as one shingle, one without words none.
    """
    hashes, starts = word_hashes([t.lower() for t in texts])
    runs = run_hashes(hashes, words)
    sets = []
    for a, b in zip(starts[:-1].tolist(), starts[1:].tolist()):
        if b - a >= words:
            values = np.sort(runs[a : b - words + 1])
            sets.append(values[np.diff(values, prepend=~values[:1]) != 0])
        else:
            sets.append(run_hashes(hashes[a:b], b - a) if b > a else hashes[:0])
    return sets


def band(size: int) -> int:
    """Bands of set size begin at 1, 4, 16 and so on."""
    return (size.bit_length() - 1) // 2


def shown_blocks(shingles: np.ndarray, common: np.ndarray, percent: int) -> np.ndarray:
    """Keys of the blocks that a set shows in each size band where it can have a partner."""
    n = len(shingles)
    largest = n * 100 // percent
    keys = []
    for scheme in range(band(n), band(largest) + 1):
        # The larger set of a pair lies in the band.  Sets of n and p shingles differ in at most (100 - percent) / (100 + percent) of n + p.
        partner = min(largest, 4 ** (scheme + 1) - 1)
        differ = (100 - percent) * (n + partner) // (100 + percent)
        # The top bit puts common shingles last.
        shown = mix(shingles + np.uint64(scheme)) >> np.uint64(1) | common.astype(np.uint64) << np.uint64(63)
        keys.append(np.partition(shown, differ)[: differ + 1] if n > differ else shown)
    return np.concatenate(keys)


def are_in(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which ``values`` are among the sorted ``known`` ones."""
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values if len(known) else np.zeros(len(values), bool)


def profile(docs: DataFrame, words: int) -> DataFrame:
    """Set size and set hash of each document, and rows without ``doc_id`` that count frequent shingles."""

    def profiles(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame, texts in text_slices(frames):
            sets = shingle_sets(texts, words)
            yield pd.DataFrame({
                "doc_id": frame["doc_id"].to_numpy(), "n": [len(s) for s in sets],
                "hash": [int(s.sum(dtype=np.uint64).view(np.int64)) for s in sets],
                "hash2": [int(mix(s).sum(dtype=np.uint64).view(np.int64)) for s in sets],
            }).astype("Int64")
            # Copies of one text count once.
            values, counts = np.unique(np.concatenate(list({hash(s.tobytes()): s for s in sets}.values())), return_counts=True)
            often = counts > 1
            yield pd.DataFrame({"doc_id": None, "n": counts[often], "hash": values[often].view(np.int64), "hash2": 0}).astype("Int64")

    return written(docs.mapInPandas(profiles, "doc_id long, n long, hash long, hash2 long"), "shingle_profile")


def meetings(docs: DataFrame, common: np.ndarray, words: int, percent: int, buckets: int) -> DataFrame:
    """``key``, ``common`` and ``node``: the documents that show an equal block, and whether it holds a common shingle.

    Documents of one batch meet in the task that reads them, and one of them
    stands for all in the shuffle.  A block that most documents show thus costs a
    record per batch.
    """

    def show(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame, texts in text_slices(frames):
            ids, sets = frame["doc_id"].to_numpy(np.int64), shingle_sets(texts, words)
            order, seen, keys, owners = np.argsort(ids, kind="stable"), set(), [], []
            sizes = [len(s) for s in sets]
            flat = np.concatenate(sets)
            is_common = np.split(are_in(flat, common), np.cumsum(sizes)[:-1])
            for i in order.tolist():
                # Equal sets are known to be linked, so the first one is enough here.
                if sizes[i] and (whole := hash(sets[i].tobytes())) not in seen:
                    seen.add(whole)
                    keys.append(shown_blocks(sets[i], is_common[i], percent))
                    owners.append(np.full(len(keys[-1]), ids[i]))
            if keys:
                keys, owners = np.concatenate(keys), np.concatenate(owners)
                order = np.argsort(keys, kind="stable")
                keys, owners = keys[order], owners[order]
                first = np.diff(keys, prepend=~keys[:1]) != 0
                pivots = owners[first][np.cumsum(first) - 1]
                # A bucket tells its keys apart by 48 bits, the lowest for a common shingle; whole sets are compared later.
                short = ((keys // np.uint64(buckets) << np.uint64(1) & np.uint64((1 << 48) - 1)) | keys >> np.uint64(63)).view(np.int64)
                yield deal(keys[first], {"keys": short[first], "docs": owners[first]}, buckets).assign(pivots=b"")
                keys = short * buckets + (keys % np.uint64(buckets)).view(np.int64)
                if not first.all():
                    rest = ~first
                    routes = mix((keys[rest] + owners[rest]).view(np.uint64))
                    yield deal(routes, {"keys": keys[rest], "docs": owners[rest], "pivots": pivots[rest]}, buckets)

    def meet(rows: pd.DataFrame) -> pd.DataFrame:
        met, bucket = rows[rows["pivots"].str.len() > 0], rows["bucket"].iloc[0]
        rows = rows[rows["pivots"].str.len() == 0]
        keys, docs = gathered(rows["keys"]), gathered(rows["docs"])
        order = np.lexsort((docs, keys))
        keys, docs = keys[order], docs[order]
        first = np.diff(keys, prepend=~keys[:1]) != 0
        group = np.cumsum(first) - 1
        several = np.bincount(group)[group] > 1 if len(keys) else first
        met = {name: gathered(met[name]) for name in ("keys", "docs", "pivots")}
        keys = np.concatenate([keys[several] * buckets + bucket, met["keys"], met["keys"]])
        return pd.DataFrame({"key": keys, "common": keys // buckets % 2 == 1, "node": np.concatenate([docs[several], met["docs"], met["pivots"]])})

    shown = docs.mapInPandas(show, "bucket long, keys binary, docs binary, pivots binary")
    met = written(shown.groupBy("bucket").applyInPandas(meet, "key long, common boolean, node long"), "near_duplicate_meetings")
    # Near duplicates show many equal blocks; of those with the same documents, one is enough.
    same = met.groupBy("key", "common").agg(F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64("node") % (1 << 40)).alias("nodes"), F.min("node").alias("least"))
    return written(met.join(same.groupBy("common", "n", "nodes", "least").agg(F.min("key").alias("key")).select("key"), "key"), "near_duplicate_members")


def sketch(shingles: np.ndarray) -> bytes:
    """Parity sketch: a shingle flips the bit that its hash names, of four to eight bits per shingle."""
    bits = max(512, 1 << (4 * len(shingles)).bit_length())
    return np.packbits(np.bincount((shingles & np.uint64(bits - 1)).astype(np.int64), minlength=bits).astype(np.uint8) & 1).tobytes()


def fewest_differences(a: bytes, b: bytes) -> int:
    """Hamming distance of two sketches: the sets differ in that many shingles at least.

    A longer sketch is folded to the other's length, which gives its set's shorter sketch.
    """
    a, b = np.frombuffer(a, np.uint8), np.frombuffer(b, np.uint8)
    while len(a) > len(b):
        a = a[: len(a) // 2] ^ a[len(a) // 2 :]
    while len(b) > len(a):
        b = b[: len(b) // 2] ^ b[len(b) // 2 :]
    return int(np.bitwise_count(a ^ b).sum())


def with_both(pairs: DataFrame, rows: DataFrame, *columns: str) -> DataFrame:
    """``pairs`` with the ``columns`` of either document."""
    for side in ("a", "b"):
        pairs = pairs.join(rows.select(F.col("doc_id").alias(side), *[F.col(c).alias(f"{c}_{side}") for c in columns]), side)
    return pairs


def may_link(pairs: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` (``a``, ``b``) that set sizes and sketches don't rule out."""

    @F.pandas_udf("boolean")
    def close(a: pd.Series, n: pd.Series, b: pd.Series, m: pd.Series) -> pd.Series:
        return pd.Series([(100 + percent) * fewest_differences(*x) <= (100 - percent) * size for x, size in zip(zip(a, b), n + m)], dtype=bool)

    sized = with_both(pairs, sketches, "n", "sketch").where(100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b"))
    return written(sized.where(close("sketch_a", "n_a", "sketch_b", "n_b")).select("a", "b"), "near_duplicate_pairs")


def link(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` whose whole sets are similar enough."""

    @F.pandas_udf("boolean")
    def similar(a: pd.Series, b: pd.Series) -> pd.Series:
        out = []
        for x, y in zip(a, b):
            x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
            both = int(are_in(x, y).sum())
            out.append(100 * both >= percent * (len(x) + len(y) - both))
        return pd.Series(out, dtype=bool)

    return written(with_both(pairs, sets, "shingles").where(similar("shingles_a", "shingles_b")).select("a", "b"), "near_duplicate_links")


def differences(seen: DataFrame, sets: DataFrame, common: np.ndarray, percent: int) -> DataFrame:
    """What components' documents (``node``) have in other ways than their block's ``pivot``: ``key`` of each shown difference.

    Of two linked documents, at least one isn't linked with the pivot unless both are in
    its component.  That one differs from the pivot by more than linked documents differ from
    each other, so both share some differences from it.  By the least number that they share, the
    document that isn't linked (``far``) shows enough of its differences to meet every
    partner, and each partner enough to meet it, which are its first ones.  ``far_first`` and ``near_first`` tell whether a
    difference is among the first ones of a document that isn't linked, or is.  Rare shingles come first, and those that
    only the pivot has come last, as all others lack them.  Documents of one batch and component share their rows.
    """

    def show(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        more, less = 100 + percent, 100 - percent
        for frame in frames:
            keys, rows, far, first = [np.zeros(0, np.uint64)], [], [], []
            for row, (pivot, own, other) in enumerate(zip(frame["pivot"], frame["shingles_a"], frame["shingles_b"])):
                own, other = np.frombuffer(own, np.uint64), np.frombuffer(other, np.uint64)
                added, missing = own[~are_in(own, other)], other[~are_in(other, own)]
                place = np.concatenate([are_in(added, common).astype(np.uint64), np.uint64(3) - are_in(missing, common).astype(np.uint64)])
                ordered = np.sort(place << np.uint64(62) | mix(np.concatenate([added, missing])) >> np.uint64(2))
                beyond = more * len(ordered) - less * (len(own) + len(other))
                shared = (more * len(ordered) + less * (len(other) - len(own))) // (2 * more) + 1
                n_first = max(0, len(ordered) - shared + 1)
                n_shown = len(ordered) + 1 + -beyond // (2 * more) if beyond > 0 else n_first
                keys.append(mix(ordered[:n_shown] + mix(np.array([pivot], np.int64).view(np.uint64))))
                rows += [row] * n_shown
                far += [beyond > 0] * n_shown
                first += [True] * n_first + [False] * (n_shown - n_first)
            far, first = np.array(far, bool), np.array(first, bool)
            shown = frame[["component", "pivot"]].iloc[rows].assign(key=np.concatenate(keys).view(np.int64), far=far, far_first=far & first, near_first=~far & first)
            yield shown.groupby(["component", "pivot", "key"], as_index=False).max()

    both = seen.join(sets.select(F.col("doc_id").alias("node"), F.col("shingles").alias("shingles_a")), "node")
    both = both.join(sets.select(F.col("doc_id").alias("pivot"), F.col("shingles").alias("shingles_b")), "pivot")
    both = both.select("component", "pivot", "shingles_a", "shingles_b")
    return written(both.mapInPandas(show, "component long, pivot long, key long, far boolean, far_first boolean, near_first boolean"), "near_duplicate_differences")


def meeting_components(shown: DataFrame) -> DataFrame:
    """``pivot``, ``component`` and a larger ``component_b`` whose documents show an equal difference from the pivot.

    Documents of two components tend to share hundreds of differences; of those
    that the same components show, one is enough.
    """
    held = shown.groupBy("key", "pivot", "component").agg(*[F.max(c).alias(c) for c in ("far", "far_first", "near_first")])
    alike = held.groupBy("key", "pivot").agg(
        F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("component", "far", "far_first", "near_first")).alias("held"), F.min("component").alias("least")
    )
    enough = alike.where("n > 1").groupBy("pivot", "n", "held", "least").agg(F.min("key").alias("key")).select("key")
    held = written(held.join(enough, "key"), "near_duplicate_components")
    others = held.select("key", *[F.col(c).alias(f"{c}_b") for c in ("component", "far", "far_first", "near_first")])
    met = held.join(others, "key").where("component < component_b and (far and near_first_b or near_first and far_b or far_first and far_first_b)")
    return written(met.select("pivot", "component", "component_b").distinct(), "near_duplicate_components")


def near_duplicate_groups(docs: DataFrame, words: int = 5, percent: int = 75) -> DataFrame:
    """Per document: doc_id, n_shingles and component_id, the smallest doc_id that it reaches by links.

    Two documents link when their shingle sets have at least ``percent`` % of
    their union in common.  A null text, or one without words, has an empty set and no
    links.  Rows without a ``doc_id`` are left out; of rows that share one, that with the smallest text counts.  Every link counts: where documents
    that met are in several components after a few comparisons each, those that
    differ from the block's central document in like ways are compared as well.
    """
    spark, docs = docs.sparkSession, one_row_per_id(docs)
    rows = profile(docs, words)
    own = rows.where("doc_id is not null")
    n_shingles = own.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    often = rows.where("doc_id is null").groupBy("hash").agg(F.sum("n").alias("n")).where("n > 2").orderBy(F.desc("n"), "hash").limit(MOST_COMMON)
    common = np.sort(often.select("hash").toPandas()["hash"].to_numpy(np.int64).view(np.uint64))

    members = meetings(docs, common, words, percent, bucket_count(spark, n_shingles * 5))
    equal = own.where("n > 0").groupBy("n", "hash", "hash2").agg(F.min("doc_id").alias("b"))
    equal = own.join(equal, ["n", "hash", "hash2"]).select(F.col("doc_id").alias("a"), "b").where("a != b")

    def to_sketches(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame, texts in text_slices(frames):
            sets = shingle_sets(texts, words)
            counts = {"n": [len(s) for s in sets], "n_common": [int(are_in(s, common).sum()) for s in sets]}
            yield pd.DataFrame({"doc_id": frame["doc_id"].to_numpy(), **counts, "sketch": [sketch(s) for s in sets]})

    def to_sets(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame, texts in text_slices(frames):
            yield pd.DataFrame({"doc_id": frame["doc_id"].to_numpy(), "shingles": [s.tobytes() for s in shingle_sets(texts, words)]})

    met = docs.join(members.select(F.col("node").alias("doc_id")).distinct(), "doc_id", "left_semi")
    sketches = written(met.mapInPandas(to_sketches, "doc_id long, n long, n_common long, sketch binary"), "shingle_sketches")
    def with_sets_of(sets: DataFrame, ids: DataFrame) -> DataFrame:
        """``sets`` and those of the documents in ``ids`` that it lacks; whole sets are made once, for the few documents that need them."""
        asked = written(ids.distinct().join(sets, "doc_id", "left_anti"), "near_duplicate_documents")
        chosen = docs.join(asked, "doc_id", "left_semi")
        return sets.unionByName(written(chosen.mapInPandas(to_sets, "doc_id long, shingles binary"), "shingle_sets"))

    sets = spark.createDataFrame([], "doc_id long, shingles binary")
    # The document with the most common shingles and the fewest others stands nearest to the text that a block's documents vary.
    central = sketches.select(F.col("doc_id").alias("node"), (2 * F.col("n_common") - F.col("n")).alias("central"))
    members = written(members.join(central, "node").distinct(), "near_duplicate_members")
    # Equal sets point at their smallest id already.
    found = placed_by(written(equal, "near_duplicate_links"))
    n_met, turn, last = sketches.count(), 0, False
    while True:
        placed = members.join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
        # Only blocks whose documents are still apart matter.  Their first and last pivot is the most central document, others are drawn.
        rank = F.xxhash64("node", F.lit(turn)) if turn and not last else F.struct("central", F.xxhash64("node"))
        apart = placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count(F.lit(1)).alias("n_block"), F.max_by(F.struct("node", "component"), rank).alias("pivot"))
        apart = apart.where("low < high")
        if not last:
            pairs = placed.join(apart.select("key", "pivot"), "key").where("component != pivot.component").select(F.col("node").alias("a"), F.col("pivot.node").alias("b"))
        else:
            # All have been compared with the central document.  Documents that show a common shingle may still share a rarer one, and then
            # they also meet on that.  Here it is enough to compare those that are similar if they share nothing but common shingles.
            sizes = sketches.select(F.col("doc_id").alias("node"), "n", "n_common")
            left = placed.join(apart.where("n_block > 2").select("key", "n_block", F.col("pivot.node").alias("pivot")), "key").join(sizes, "node")
            left = left.where(~F.col("common") | (100 * F.col("n_common") >= percent * F.col("n")))
            left = written(left.select("key", "n_block", "pivot", "node", "component", "common", "n", "n_common"), "near_duplicate_members")
            enough = (100 + percent) * F.least("n_common", "n_common_b") >= percent * (F.col("n") + F.col("n_b"))
            alike = 100 * F.least("n", "n_b") >= percent * F.greatest("n", "n_b")

            def others(rows: DataFrame, key: str) -> DataFrame:
                return rows.select(key, *[F.col(c).alias(f"{c}_b") for c in ("node", "component", "common", "n", "n_common")])

            few = left.where(F.col("n_block") <= SMALL_BLOCK)
            few = few.join(others(few, "key"), "key").where((F.col("component") < F.col("component_b")) & alike & (~F.col("common") | enough))
            seen = left.where(F.col("n_block") > SMALL_BLOCK).groupBy("node", "component", "n", "n_common", "pivot").agg(F.min("common").alias("common"))
            seen = written(seen, "near_duplicate_members")
            sets = with_sets_of(sets, seen.select(F.explode(F.array("node", "pivot")).alias("doc_id")))
            shown = differences(seen, sets, common, percent)
            # The component with fewer documents is spelled out first, and each of them then finds its partners in the other.
            met, sizes = meeting_components(shown), seen.groupBy("pivot", "component").agg(F.count(F.lit(1)).alias("size"))
            met = met.join(sizes, ["pivot", "component"]).join(sizes.select("pivot", F.col("component").alias("component_b"), F.col("size").alias("size_b")), ["pivot", "component_b"])
            ends = F.array_sort(F.array(F.struct("size", "component"), F.struct(F.col("size_b").alias("size"), F.col("component_b").alias("component"))))
            met = met.select("pivot", ends[0]["component"].alias("component"), ends[1]["component"].alias("component_b"))
            many = seen.join(met, ["pivot", "component"]).join(others(seen, "pivot"), ["pivot", "component_b"])
            many = many.where(alike & (~(F.col("common") | F.col("common_b")) | enough))
            pairs = few.select("node", "node_b").union(many.select("node", "node_b")).select(F.least("node", "node_b").alias("a"), F.greatest("node", "node_b").alias("b"))
        pairs = may_link(written(pairs.distinct(), "near_duplicate_pairs"), sketches, percent)
        sets = with_sets_of(sets, pairs.select(F.explode(F.array("a", "b")).alias("doc_id")))
        more = link(pairs, sets, percent)
        n_more = more.count()
        if n_more:
            found = connected_components(found.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(more))
        if last:
            break
        turn += 1
        last = turn == PIVOT_TURNS or n_more < LEAST_PROGRESS * n_met
    return own.join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id")
    )
