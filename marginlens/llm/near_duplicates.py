"""Groups of near-duplicate documents by an exact Jaccard join of word n-grams.

Two documents are linked if their sets of five-word shingles have a Jaccard
similarity of at least 0.8. Comparing all pairs is out of the question, so the join
uses prefixes: with the tokens of each set in one global order, rarest first, two
similar sets share a token near the start. Tokens that many sets hold would bring
too many candidates together. They are dealt into classes, the prefix is extended, and only
combinations of two tokens of one class are indexed. Candidates are then verified.

Steps: equal sets become one; sets that share too little with any other leave
early; the rest is indexed; each group of candidates is compared with its most typical
member, then what is still apart with one another; links become components.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.window import Window

from marginlens.llm.corpus import batch_of, give_back_memory, slices, stored
from marginlens.llm.words import ascii_words_of

SHINGLE_WORDS = 5
#: Least similarity, in hundredths: 100 * intersection >= SIMILARITY * union.
SIMILARITY = 80
#: Tokens in more sets than this are frequent; it only decides how the candidates are found.
FREQUENT = 32
#: Size of the filter that picks the texts of candidates: 32 MB, enough for some 20 million of them.
MOST_FILTER_BITS = 1 << 28
MIX = np.uint64(0x9E3779B97F4A7C15)


def mixed(keys: np.ndarray) -> np.ndarray:
    """A hash of 64-bit keys."""
    keys = (keys ^ (keys >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    keys = (keys ^ (keys >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return keys ^ (keys >> np.uint64(32))


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """Each text's shingles as sorted distinct 64-bit hashes; a shorter text is one shingle, an empty one has none."""
    words = ascii_words_of(texts)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words.distinct), np.uint64, len(words.distinct))[words.at]
    out, start = [], 0
    for count in words.counts.tolist():
        own = hashes[start : start + count]
        start += count
        size = min(count, SHINGLE_WORDS)
        keys = np.full(max(0, count - SHINGLE_WORDS + 1) or min(count, 1), np.uint64(size))
        for j in range(size):
            keys = mixed(keys * MIX + own[j : j + len(keys)])
        out.append(np.unique(keys))
    return out


def least_shared(size: int) -> int:
    """Tokens that a set of this size shares with any similar set, at least."""
    return -(-SIMILARITY * size // 100)


def least_shared_by_smaller(size: int) -> int:
    """The same for the smaller of two similar sets, or either of two equally large ones."""
    return -(-2 * SIMILARITY * size // (100 + SIMILARITY))


def spare(size: int) -> int:
    """Extra tokens of the first, coarse prefix: that many must be shared, which common phrases alone don't reach."""
    return -(-size // 20)


SETS = pa.schema({"doc_id": pa.int64(), "n_shingles": pa.int64(), "node": pa.int64(), "prefix": pa.list_(pa.int64())})
#: 64-bit words of a set's parity map.
MAP_WORDS = 8
FULL = pa.schema({"node": pa.int64(), "tokens": pa.list_(pa.int64()), "parity": pa.list_(pa.int64())})
SIGNATURES = pa.schema({
    "signature": pa.int64(), "node": pa.int64(), "size": pa.int64(), "common": pa.int64(), "indexed": pa.bool_(),
})


def set_name(tokens: np.ndarray) -> int | None:
    """A hash of a whole set, by which equal sets are one node; none for an empty set."""
    return xxhash.xxh3_64_intdigest(tokens.tobytes()) - 2**63 if len(tokens) else None


def parity_map(tokens: np.ndarray) -> np.ndarray:
    """Bits that say whether an odd number of a set's tokens falls on them.

    Tokens that two sets share cancel out, so the sets differ in at least as many
    tokens as their maps differ in bits.
    """
    odd = np.bincount((tokens % np.uint64(64 * MAP_WORDS)).astype(np.int64), minlength=64 * MAP_WORDS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def read_sets(docs: DataFrame) -> DataFrame:
    """Every document's number of shingles, the node of its set, and its tokens with the smallest hashes."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, 1):
                rows = []
                for doc_id, tokens in zip(batch.column(0).to_pylist(), shingle_sets(batch.column(1))):
                    n = len(tokens)
                    prefix = tokens[: n - least_shared(n) + spare(n)].view(np.int64)
                    rows.append((doc_id, n, set_name(tokens), prefix))
                yield batch_of(rows, SETS)
            give_back_memory()

    return docs.select("doc_id", "text").mapInArrow(read, from_arrow_schema(SETS))


def read_tokens(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """All tokens of the set of each text whose doc_id is in ``chosen``, and their parity map.

    A few other texts come along, as a filter of bounded size stands in for the ids. It
    is applied where the texts are read, so none of them is shuffled.
    """
    ids = id_filter(chosen)
    shared = docs.sparkSession.sparkContext.broadcast(ids)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole.filter(pa.array(may_hold(shared.value, whole.column(1).to_numpy())))):
                sets = shingle_sets(batch.column(0))
                yield batch_of([(set_name(t), t.view(np.int64), parity_map(t)) for t in sets], FULL)
            give_back_memory()

    return docs.select("text", F.xxhash64("doc_id").alias("key")).mapInArrow(read, from_arrow_schema(FULL))


def id_filter(chosen: DataFrame) -> np.ndarray:
    """A Bloom filter of the doc_ids in ``chosen``: two bits an id, in at most MOST_FILTER_BITS.

    Beyond that size more texts are read than needed; the result stays the same.
    """
    bits = min(MOST_FILTER_BITS, max(1 << 16, 1 << (16 * chosen.count()).bit_length()))
    key = F.xxhash64("doc_id")
    places = F.explode(F.array(key.bitwiseAND(bits - 1), F.shiftrightunsigned(key, 32).bitwiseAND(bits - 1)))
    words = chosen.select(places.alias("place")).groupBy(F.shiftright("place", 6).alias("word"))
    found = words.agg(F.bit_or(F.expr("shiftleft(1L, cast(place & 63 AS int))")).alias("held")).toArrow()
    made = np.zeros(bits // 64, np.int64)
    made[found["word"].to_numpy()] = found["held"].to_numpy()
    return made


def may_hold(ids: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether a filter may hold each of the hashed ids."""
    keys, bits, found = keys.view(np.uint64), np.uint64(64 * len(ids) - 1), True
    for place in (keys & bits, keys >> np.uint64(32) & bits):
        found = found & (ids.view(np.uint64)[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)
    return found


def prefix_signatures(
    size: int, tokens: list[tuple[int, int]], allowed: int, classes: int, frequent: int = FREQUENT
) -> set[int]:
    """Signatures of a set of which at least one is shared with every similar set.

    ``tokens`` are (frequency, hash) of those that other sets hold too, rarest
    first; the set's other tokens stand before them. ``allowed`` is how many tokens
    may be missing from a similar set. If two sets share no rare token and at most one
    token of each class, all other tokens of the prefix are missing, so the prefix is
    extended until those would be too many.
    """
    missing, found = size - len(tokens), set()
    dealt: dict[int, list[int]] = {}
    for frequency, token in tokens:
        if missing > allowed:
            break
        if frequency <= frequent:
            found.add(token)
            missing += 1
        else:
            held = dealt.setdefault(token % classes, [])
            missing += bool(held)
            held.append(token)
    for held in dealt.values():
        for a, b in combinations(sorted(held), 2):
            found.add(xxhash.xxh3_64_intdigest(np.array([a, b, classes], np.int64).tobytes()) - 2**63)
    return found


def class_numbers(size: int) -> set[int]:
    """Numbers of classes that a set is indexed under; similar sets have one in common.

    About an eighth to a quarter of the size, so that few tokens of a prefix meet in a class.
    """
    sizes = least_shared(size), 100 * size // SIMILARITY
    return {max(1, 2 ** n.bit_length() // 8) for n in sizes}


def signatures(ranked: DataFrame, frequent: int) -> DataFrame:
    """Signature rows of sets (node, size, tokens).

    Of two similar sets the smaller one shares more of its tokens, so a shorter
    prefix is enough for its side of the join; those rows are marked ``indexed``.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                node, size, held = (c[i].as_py() for c in batch.columns)
                tokens = sorted({(t["frequency"], t["token"]) for t in held})
                long, short = set(), set()
                for classes in class_numbers(size):
                    long |= prefix_signatures(size, tokens, size - least_shared(size), classes, frequent)
                    short |= prefix_signatures(size, tokens, size - least_shared_by_smaller(size), classes, frequent)
                if long or short:
                    yield batch_of([(s, node, size, len(tokens), s in short) for s in long | short], SIGNATURES)

    return ranked.select("node", "size", "tokens").mapInArrow(read, from_arrow_schema(SIGNATURES))


def verified(pairs: DataFrame, full: DataFrame) -> DataFrame:
    """The pairs (a, b) whose sets are similar."""
    left = full.select(F.col("node").alias("a"), F.col("tokens").alias("a_tokens"))
    right = full.select(F.col("node").alias("b"), F.col("tokens").alias("b_tokens"))
    both = F.size(F.array_intersect("a_tokens", "b_tokens"))
    similar = 100 * both >= SIMILARITY * (F.size("a_tokens") + F.size("b_tokens") - both)
    return pairs.join(left, "a").join(right, "b").where(similar).select("a", "b").distinct()


def may_be_similar(size_a: Column, common_a: Column, size_b: Column, common_b: Column) -> Column:
    """Whether two sets could be similar, given how many tokens each has in common with any other set."""
    return (100 + SIMILARITY) * F.least(common_a, common_b) >= SIMILARITY * (size_a + size_b)


def maps_allow(size_a: Column, map_a: Column, size_b: Column, map_b: Column) -> Column:
    """Whether two sets could be similar, given how far their parity maps differ."""
    differing = sum(F.bit_count(map_a[i].bitwiseXOR(map_b[i])) for i in range(MAP_WORDS))
    return (100 + SIMILARITY) * differing <= (100 - SIMILARITY) * (size_a + size_b)


def components(links: DataFrame) -> DataFrame:
    """(node, component) for all nodes of ``links`` (a, b): the smallest node that can be reached."""
    edges = stored(links.union(links.select("b", "a")).distinct().toDF("node", "other"), "links")
    labels = stored(edges.groupBy("node").agg(F.least("node", F.min("other")).alias("component")), "components")
    while True:
        told = edges.join(labels.toDF("other", "told"), "other").groupBy("node").agg(F.min("told").alias("told"))
        lower = labels.join(told, "node").select("node", F.least("component", "told").alias("component"), F.col("component").alias("_was"))
        # A label is a node with a label of its own; following it halves the way.
        jump = lower.select(F.col("node").alias("component"), F.col("component").alias("_next"))
        moved = stored(lower.join(jump, "component", "left").select("node", F.coalesce("_next", "component").alias("component"), "_was"), "components")
        labels = moved.select("node", "component")
        if moved.where("component <> _was").isEmpty():
            return labels


def group_near_duplicates(docs: DataFrame, frequent: int = FREQUENT) -> DataFrame:
    """Every document of ``docs`` (doc_id, text) with n_shingles and component_id.

    Words are lower-cased (A-Z) and separated by ASCII white space. ``component_id`` is the
    smallest doc_id that can be reached by links, the document's own included. Texts
    of fewer than five words are one shingle; null texts and those without words have
    none and are linked with nothing. Rows that share a doc_id are each judged by their
    own text. Rows without a doc_id are left out. Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id IS NOT NULL")
    sets = stored(read_sets(docs), "shingle_sets")
    named = sets.where("node IS NOT NULL")
    nodes = named.groupBy("node").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("size"), F.count("*").alias("copies")
    )

    # Which sets share enough of their first tokens with others at all?
    holders = Window.partitionBy("token")
    first = named.select("node", F.explode("prefix").alias("token"))
    shared = first.withColumn("_shared", F.min("node").over(holders) < F.max("node").over(holders)).where("_shared")
    counts = shared.groupBy("node").agg(F.count("*").alias("shared"))
    least = F.ceil(F.ceil(F.col("size") * SIMILARITY / 100) / 20)
    left = nodes.join(counts, "node").where(F.col("shared") >= least * F.col("copies"))
    left = stored(left.select("node", "doc_id", "size"), "similar_candidates")

    # Frequencies among those that are left, and signatures.
    full = stored(read_tokens(docs, left), "shingle_tokens")
    ranked = (
        full.select("node", F.explode("tokens").alias("token"))
        .withColumn("frequency", F.count("*").over(holders))
        .where("frequency > 1")
        .groupBy("node").agg(F.collect_list(F.struct("frequency", "token")).alias("tokens"))
    )
    keys = stored(signatures(ranked.join(left.select("node", "size"), "node"), frequent), "shingle_signatures")

    # Every group of candidates against the member that has the fewest tokens of its own.
    typical = F.min(F.struct((F.col("size") - F.col("common")).alias("own"), "node", "size", "common"))
    hubs = keys.groupBy("signature").agg(typical.alias("hub"), F.count("*").alias("n")).where("n > 1").select("signature", "hub")
    stars = keys.join(hubs, "signature").where(F.col("node") != F.col("hub.node"))
    stars = stars.where(may_be_similar(F.col("size"), F.col("common"), F.col("hub.size"), F.col("hub.common")))
    # One hub for each set is enough here; what it doesn't link is compared below.
    pairs = stars.groupBy(F.col("node").alias("a")).agg(F.min("hub")["node"].alias("b"))
    links = stored(verified(pairs, full), "near_duplicate_links")

    # Members still in different components, one with another.
    labels = components(links)
    placed = keys.join(labels, "node", "left").withColumn("component", F.coalesce("component", "node"))
    several = placed.groupBy("signature").agg(F.min("component").alias("lo"), F.max("component").alias("hi")).where("lo < hi")
    maps = full.select("node", "parity").dropDuplicates(["node"])
    apart = stored(placed.join(several.select("signature"), "signature").join(maps, "node"), "near_duplicate_rest")
    a, b = apart.where("indexed").alias("a"), apart.alias("b")
    rest = a.join(b, F.col("a.signature") == F.col("b.signature")).where(
        (F.col("a.component") != F.col("b.component"))
        & (F.struct("a.size", "a.node") < F.struct("b.size", "b.node"))
        & may_be_similar(F.col("a.size"), F.col("a.common"), F.col("b.size"), F.col("b.common"))
        & maps_allow(F.col("a.size"), F.col("a.parity"), F.col("b.size"), F.col("b.parity"))
    )
    more = verified(rest.select(F.col("a.node").alias("a"), F.col("b.node").alias("b")).distinct(), full)
    found = components(links.union(more))

    # A component is named after its smallest document.
    placed = nodes.join(found, "node", "left").select("node", "doc_id", F.coalesce("component", "node").alias("component"))
    names = placed.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    groups = placed.select("node", "component").join(names, "component").select("node", "component_id")
    return sets.select("doc_id", "n_shingles", "node").join(groups, "node", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )
