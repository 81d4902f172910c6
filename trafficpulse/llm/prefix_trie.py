"""The trie of conversation prefixes, by the recursion of a van Emde Boas layout.

Conversations that begin with the same turns share a path of the trie, and could share the work a
model does on it.  Sequences are cut at half their depth: the upper trie holds the first halves,
and a forest of lower tries hangs from the cut.  Both are cut again in the same way, all of them
at once, until each is one turn deep.

* On the way in, a prefix gets its name: that of the cut above it joined to its own name below
  the cut.  Equal prefixes get equal names, without comparing conversations.
* On the way out, the totals of each lower forest are grafted onto the cut that it hangs from.

So a conversation of n turns takes log2(n) steps, and no step holds a whole long conversation:
places are dealt in stretches of ``2 ** stretch_bits``.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from trafficpulse.llm.mixing import WORD
from trafficpulse.llm.storage import cut_lineage

TRIE = ("conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, "
        "n_leaves bigint, saved_tokens bigint, ends_sha256 string")
_IDS_AT_ONCE = 16          # bits: ids of up to 65,536 conversations are joined into one text


def _name(*parts: Column) -> Column:
    """128 bits of the SHA-256 of the joined parts."""
    return F.substring(F.unhex(F.sha2(F.concat(*parts), 256)), 1, 16)


def _places(turns: DataFrame, ids: DataFrame | None, stretch_bits: int) -> DataFrame:
    """One row per conversation and place: 0 is the root, and turns follow in their order.

    Columns: conv_id, place, stretch, name (of this turn alone) and n_words.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    said = turns.select(
        "conv_id", "turn", _name(F.encode(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), "UTF-8")).alias("name"),
        F.regexp_count(text, F.lit(WORD)).cast("bigint").alias("n_words"),
        F.coalesce(F.shiftright(F.col("turn").cast("bigint"), stretch_bits), F.lit(-2**63)).alias("run"))
    # Rows are counted within runs of turn numbers, so that a long conversation is no single group.
    before = Window.partitionBy("conv_id").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    later = (said.groupBy("conv_id", "run").count().withColumn("earlier", F.sum("count").over(before))
             .where("earlier > 0").drop("count"))
    inside = Window.partitionBy("conv_id", "run").orderBy(F.asc_nulls_first("turn"), "name")
    placed = (said.withColumn("place", F.row_number().over(inside)).join(later, ["conv_id", "run"], "left")
              .select("conv_id", (F.col("place") + F.coalesce("earlier", F.lit(0))).alias("place"), "name", "n_words"))
    everyone = turns.select("conv_id") if ids is None else turns.select("conv_id").union(ids.select("conv_id"))
    roots = everyone.distinct().select("conv_id", F.lit(0).cast("bigint").alias("place"),
                                       F.lit(bytes(16)).alias("name"), F.lit(0).cast("bigint").alias("n_words"))
    return roots.union(placed).withColumn("stretch", F.shiftright("place", stretch_bits))


def _below_cut(step: int) -> Column:
    """Whether a place lies in the lower half of its subtrie of ``2 ** (step + 1)`` places."""
    return F.shiftright("place", step).bitwiseAND(F.lit(1).cast("bigint")) == 1


def _at_cut(rows: DataFrame, step: int, value: str, out: str, stretch_bits: int) -> DataFrame:
    """Add ``out``: for places below their subtrie's cut, ``value`` at the last place above it."""
    is_cut = F.pmod(F.col("place") + 1, F.lit(2 ** (step + 1))) == 2 ** step
    if step < stretch_bits:
        subtrie = Window.partitionBy("conv_id", "stretch", F.shiftright("place", step + 1))
        return rows.withColumn(out, F.when(_below_cut(step), F.max(F.when(is_cut, F.col(value))).over(subtrie)))
    # The lower half covers whole stretches: hand each of them the value.
    reach = F.sequence(F.col("stretch") + 1, F.col("stretch") + 2 ** (step - stretch_bits))
    cuts = rows.where(is_cut).select("conv_id", F.explode(reach).alias("stretch"), F.col(value).alias(out))
    return rows.join(cuts, ["conv_id", "stretch"], "left")


def _name_prefixes(rows: DataFrame, steps: int, stretch_bits: int) -> DataFrame:
    """Replace ``name`` by that of the whole prefix, and add ``cut0``, ``cut1``...: the names of the
    cuts that a place lies below.  The first that isn't null is the place right above."""
    for step in range(steps):
        rows = _at_cut(rows, step, "name", "above", stretch_bits)
        rows = rows.withColumn("name", F.when(F.col("above").isNotNull(), _name(F.col("above"), F.col("name")))
                               .otherwise(F.col("name"))).drop("above")
        if step >= stretch_bits:
            rows = cut_lineage(rows, "named-prefixes")
    for step in range(steps):
        rows = _at_cut(rows, step, "name", f"cut{step}", stretch_bits)
    return rows


def _graft(nodes: DataFrame, steps: int) -> DataFrame | None:
    """What hangs below each node, apart from its own: name, more_leaves and more_saved.

    The largest subtries come first.  A node that was the cut of a larger one passes on what it
    got there.
    """
    got: list[DataFrame] = []
    for step in reversed(range(steps)):
        below = nodes.where(F.col(f"cut{step}").isNotNull()).select("name", f"cut{step}", "leaves", "saved")
        if got:
            below = below.join(reduce(DataFrame.union, got), "name", "left")
        else:
            below = below.withColumns({"more_leaves": F.lit(0), "more_saved": F.lit(0)})
        got.append(cut_lineage(
            below.groupBy(F.col(f"cut{step}").alias("name"))
            .agg(F.sum(F.col("leaves") + F.coalesce("more_leaves", F.lit(0))).alias("more_leaves"),
                 F.sum(F.col("saved") + F.coalesce("more_saved", F.lit(0))).alias("more_saved")), "grafts"))
    return reduce(DataFrame.union, got) if got else None


def _digest_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 per name over its texts, which come in order; only the running digest is held."""
    name, digest = None, None
    for batch in batches:
        names, digests = [], []
        for next_name, text in zip(batch.column("name").to_pylist(), batch.column("ids").to_pylist()):
            if next_name == name:
                digest.update(b"," + text.encode())
                continue
            if name is not None:
                names.append(name)
                digests.append(digest.hexdigest())
            name, digest = next_name, hashlib.sha256(text.encode())
        yield pa.RecordBatch.from_arrays([pa.array(names, pa.binary()), pa.array(digests, pa.string())], ["name", "ends_sha256"])
    if name is not None:
        yield pa.RecordBatch.from_arrays([pa.array([name], pa.binary()), pa.array([digest.hexdigest()])], ["name", "ends_sha256"])


def _ends(rows: DataFrame) -> DataFrame:
    """Digest of the ids of the conversations that end at each node, in ascending order."""
    last = rows.groupBy("conv_id").agg(F.max_by("name", "place").alias("name"))
    texts = (last.groupBy("name", F.shiftright("conv_id", _IDS_AT_ONCE).alias("part"))
             .agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")))
    return (texts.repartition("name").sortWithinPartitions("name", "part").select("name", "ids")
            .mapInArrow(_digest_ids, "name binary, ends_sha256 string"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, stretch_bits: int = 12) -> DataFrame:
    """One row per distinct prefix of the conversations, and what sharing it would save.

    ``turns`` has conv_id, turn, role and text; ``conversations`` may name further conv_ids, that
    have no turns.  Turns are taken by number, null first; a null role or text is empty.  Turns
    that share a number come in a fixed order by their content, and repeated rows count as turns
    of their own.  Other columns are ignored.  Rows without a conv_id are left out.

    Returns per prefix: conv_id (the smallest that has it), depth (its turns; 0 is the root),
    parent_conv_id (conv_id of the prefix one turn shorter), n_convs, n_children, n_leaves,
    saved_tokens (words that need not be read again if each prefix in the subtree is read once)
    and ends_sha256 (SHA-256 of the ids that end here, ascending, with commas).  Without
    conversations there are no rows.
    """
    turns = turns.where("conv_id is not null")
    if conversations is not None:
        conversations = conversations.where("conv_id is not null")
    rows = cut_lineage(_places(turns, conversations, stretch_bits), "places")
    deepest = rows.agg(F.max("place")).first()[0]
    if deepest is None:
        return turns.sparkSession.createDataFrame([], TRIE)
    steps = int(deepest).bit_length()
    rows = cut_lineage(_name_prefixes(rows, steps, stretch_bits), "prefixes")
    cuts = [f"cut{step}" for step in range(steps)]
    found = (rows.groupBy("name", "place", "n_words", *cuts)
             .agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"))
             .withColumn("parent", F.coalesce(*cuts, F.lit(None).cast("binary"))))
    found = cut_lineage(found, "found")
    children = found.where("parent is not null").groupBy(F.col("parent").alias("name")).agg(F.count("*").alias("n_children"))
    nodes = cut_lineage(
        found.join(children, "name", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)).cast("bigint"))
        .withColumns({"leaves": (F.col("n_children") == 0).cast("bigint"), "saved": (F.col("n_convs") - 1) * F.col("n_words")}),
        "nodes")
    parents = nodes.where("n_children > 0").select(F.col("name").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    grafts = _graft(nodes, steps)
    if grafts is None:
        nodes = nodes.withColumns({"more_leaves": F.lit(0), "more_saved": F.lit(0)})
    else:
        nodes = nodes.join(grafts, "name", "left")
    return (nodes.join(_ends(rows), "name", "left").join(parents, "parent", "left").select(
        "conv_id", F.col("place").alias("depth"), "parent_conv_id", "n_convs", "n_children",
        (F.col("leaves") + F.coalesce("more_leaves", F.lit(0))).cast("bigint").alias("n_leaves"),
        (F.col("saved") + F.coalesce("more_saved", F.lit(0))).cast("bigint").alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
