"""Text probabilities from a hierarchical Pitman-Yor language model.

The next word depends on the ``CONTEXT_WORDS`` words before it. Each context is
a Chinese restaurant whose dishes are the words that followed it. Its parent is
the context shortened by its first word, and the parent's customers are the
tables of its children. The empty context has a uniform base over the words seen
and one unseen.

Seating is sampled by Gibbs sweeps: all customers of one dish leave and sit down
again one after the other, given everybody else. Once many of them sit, they
come in small groups, so that a dish with billions of customers takes few steps.
``SAMPLES`` chains of sweeps run side by side, and a word's probability is the
mean of what their last seatings give it. Words that followed a context once in
all texts have one table there in every seating, so the sweeps leave them out.

Every context and word of the training texts is counted. The restaurants are
distributed tables, seated and scored by grouped passes and joins; only totals
reach the driver. Words and contexts are 64-bit hashes in these tables.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forgepulse.llm.common import drop_staged, map_batches, map_texts, split_words, staged, text_bytes

END = b"\n"  # no word can hold a line feed
CONTEXT_WORDS = 2
SAMPLES = 4
SWEEPS = 2
STRENGTH = 1.0
KNOWN_HASHES = 300_000  # words whose hash a task remembers
CONTEXTS = [f"c{i}" for i in range(1, CONTEXT_WORDS + 1)]


def _by_sample(name: str) -> list[str]:
    """A column for every sample: ``name``, ``name1``, ``name2`` and so on."""
    return [name, *(f"{name}{i}" for i in range(1, SAMPLES))]


CUSTOMERS, TABLES, OPENING, EVERYONE, NEW, P, LOG, OTHER, PASSED = map(_by_sample, (
    "customers", "tables", "opening", "everyone", "new", "p", "log", "other", "passed"))


def _uniform(keys: np.ndarray, step: int) -> np.ndarray:
    """A number from 0 to 1 for every key and step, the same in every run."""
    x = keys + np.uint64(step * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return ((x ^ (x >> np.uint64(31))) >> np.uint64(11)).astype(np.float64) / 2.0 ** 53


def seat(customers: np.ndarray, new_table: np.ndarray, discount: float, keys: np.ndarray, sweep: int) -> np.ndarray:
    """Tables of each dish after its ``customers`` sat down; ``new_table`` is the weight of opening one."""
    tables = (customers > 0).astype(np.float64)
    seated = tables.copy()
    step = 1000 * sweep
    active = np.nonzero(customers > seated)[0]
    while len(active):
        step += 1
        n, t, a = seated[active], tables[active], new_table[active]
        group = np.minimum(np.maximum(1.0, np.floor(n / 8)), customers[active] - n)
        opened = np.floor(group * a / (n - discount * t + a) + _uniform(keys[active], step))
        tables[active] = t + opened
        seated[active] = n + group
        active = active[customers[active] > seated[active]]
    return tables


def discount_of(once: float, twice: float) -> float:
    """Discount from the dishes with one and with two customers."""
    return float(np.clip(once / max(once + 2 * twice, 1.0), 0.1, 0.9))


def mix(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """One 64-bit hash of two; their order matters."""
    x = (a * np.uint64(0x9E3779B97F4A7C15) + np.uint64(0x632BE59BD9B4E019)) ^ b
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


@dataclass(frozen=True)
class LanguageModel:
    """Probabilities by context length, from the longest to one word, then of words alone.

    ``dishes`` have ``log``, the log10 probability of a word that followed the
    context, and ``count``, how often the word occurs at all. ``contexts`` have
    ``other``, log10 of the share that all other words take from the parent.
    Other samples follow in ``log1``, ``other1`` and so on; the longest
    contexts' ``log`` is already that of the mean over all samples.
    """

    dishes: list[DataFrame]
    contexts: list[DataFrame]
    words: DataFrame
    tokens: int
    types: int
    unseen_by_sample: list[float]

    @property
    def unseen(self) -> float:
        return self.unseen_by_sample[0]


def grams(docs: DataFrame) -> DataFrame:
    """``row, doc_id, w, c1, c2, ..., times``: each text's words with their contexts of every length.

    ``row`` tells the rows of ``docs`` (``doc_id, text`` in bytes) apart. Each text closes with ``END``.
    """
    names = ["row", "doc_id", "w", *CONTEXTS, "times"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[bytes, int] = {}
        end = xxhash.xxh64_intdigest(END)
        start = TaskContext.get().partitionId() << 36
        for batch in batches:
            codes: list[int] = []
            sizes = []
            for text in batch.column(1).to_pylist():
                codes += [end] * CONTEXT_WORDS  # a text follows an end
                words = split_words(text)
                for word in words:
                    code = known.get(word)
                    if code is None:
                        code = xxhash.xxh64_intdigest(word)
                        if len(known) < KNOWN_HASHES:
                            known[word] = code
                    codes.append(code)
                codes.append(end)
                sizes.append(len(words) + 1)
            if not sizes:
                continue
            line = np.array(codes, dtype=np.uint64)
            place = np.repeat(np.arange(len(sizes)), sizes)
            at = np.arange(len(place)) + CONTEXT_WORDS * (place + 1)
            columns, context = [line[at]], np.zeros(len(at), dtype=np.uint64)
            for back in range(1, CONTEXT_WORDS + 1):
                context = mix(context, line[at - back])
                columns.append(context)
            _, first, times = np.unique(mix(mix(context, columns[0]), place.astype(np.uint64)),
                                        return_index=True, return_counts=True)
            place = place[first]
            yield pa.RecordBatch.from_arrays(
                [pa.array(start + place), batch.column(0).take(pa.array(place)),
                 *(pa.array(c[first].view(np.int64)) for c in columns), pa.array(times)], names)
            start += len(sizes)

    return map_texts(docs, read, ", ".join(f"{name} bigint" for name in names))


class _Tables:
    """The staged tables of one model; those that no later step reads are deleted on the way."""

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark
        self.held: list[DataFrame] = []

    def add(self, df: DataFrame, name: str) -> DataFrame:
        self.held.append(staged(df, name))
        return self.held[-1]

    def keep(self, tables: list[DataFrame]) -> None:
        """Delete all but ``tables``, and the shuffles that wrote them."""
        kept = {id(table) for table in tables}
        drop_staged(self.spark, [table for table in self.held if id(table) not in kept])
        self.held = [table for table in self.held if id(table) in kept]
        # Spark deletes the files of a shuffle once its plan is collected as garbage.
        self.spark.sparkContext._jvm.System.gc()


@dataclass(frozen=True)
class _Counts:
    """What the texts hold, by context length from none on.

    ``grams`` have ``times``, how often a word followed a context, and ``single``,
    how many contexts one word longer it followed once. ``guests`` have ``once``,
    how many words followed a context once; ``once`` is the sum over all contexts.
    """

    grams: list[DataFrame]
    guests: list[DataFrame | None]
    once: list[int]
    tokens: int
    types: int

    def met_once(self, length: int) -> DataFrame:
        one = F.lit(1).cast("bigint")
        return self.grams[length].filter("times = 1").select(
            "w", *CONTEXTS[:length], *[one.alias(name) for name in (*CUSTOMERS, *TABLES)])


def _counted(docs: DataFrame, store: _Tables) -> _Counts:
    alone = F.count_if(F.col("times") == 1)
    grams_by_length = [store.add(grams(docs).groupBy("w", *CONTEXTS).agg(F.sum("times").alias("times")), "grams")]
    for k in range(CONTEXT_WORDS - 1, -1, -1):
        grams_by_length.insert(0, store.add(grams_by_length[0].groupBy("w", *CONTEXTS[:k]).agg(
            F.sum("times").alias("times"), alone.alias("single")), f"grams-{k}"))
    guests = [None, *(store.add(level.groupBy(f"c{k}").agg(
        alone.alias("once"), F.max(F.col("times") > 1).alias("sampled")), f"guests-{k}")
        for k, level in enumerate(grams_by_length[1:], 1))]
    totals = grams_by_length[0].agg(F.sum("times").alias("n"), F.count("*").alias("v")).first()
    return _Counts(grams_by_length, guests, [level.filter("times = 1").count() for level in grams_by_length],
                   totals["n"] or 0, totals["v"])


def _discounts(level: DataFrame, once: int) -> list[float]:
    """Discounts of every sample; ``once`` dishes with one customer are not in ``level``."""
    counts = level.agg(*[F.count_if(F.col(c) == n) for c in CUSTOMERS for n in (1, 2)]).first()
    return [discount_of(once + counts[2 * i], counts[2 * i + 1]) for i in range(SAMPLES)]


def _seated(level: DataFrame, length: int, discounts: list[float], sweep: int) -> DataFrame:
    """``level`` with new tables for the customers of every sample; ``new`` are the weights of opening one."""
    keys = ["w", *CONTEXTS[:length]]
    level = level.select(*keys, *CUSTOMERS, *NEW)

    def sit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = dict(zip(batch.schema.names, batch.columns, strict=True))
            place = mix(*(columns[c].to_numpy().view(np.uint64) for c in (keys[-1], "w")))
            tables = [seat(columns[c].to_numpy().astype(np.float64), columns[n].to_numpy(), discount, place,
                           sweep * SAMPLES + i)
                      for i, (c, n, discount) in enumerate(zip(CUSTOMERS, NEW, discounts, strict=True))]
            yield pa.RecordBatch.from_arrays(
                [columns[c] for c in (*keys, *CUSTOMERS)] + [pa.array(t.astype(np.int64)) for t in tables],
                [*keys, *CUSTOMERS, *TABLES])

    return map_batches(level, sit, ", ".join(f"{name} bigint" for name in (*keys, *CUSTOMERS, *TABLES)))


def _parents(tables: DataFrame, before: list[DataFrame], counts: _Counts, store: _Tables,
             sweep: int) -> list[tuple[DataFrame, list[float]]]:
    """Restaurants with their discounts from the empty context on; each serves the ``tables`` of the one below.

    ``before`` are the same restaurants in the seating before this sweep; without it, every word gets one table.
    """
    levels = []
    for k in range(CONTEXT_WORDS - 1, -1, -1):
        keys = ["w", *CONTEXTS[:k]]
        no_table, no_weight = F.lit(0).cast("bigint"), F.lit(0.0)
        guests = tables.select(*keys, *TABLES, *[no_weight.alias(n) for n in NEW]).unionByName(
            counts.grams[k].filter("times > 1").select(
                *keys, *[F.col("single").alias(t) for t in TABLES], *[no_weight.alias(n) for n in NEW]))
        if before:
            guests = guests.unionByName(before[k].select(*keys, *[no_table.alias(t) for t in TABLES], *NEW))
        level = store.add(guests.groupBy(*keys).agg(
            *[F.sum(t).alias(c) for t, c in zip(TABLES, CUSTOMERS, strict=True)],
            *[F.sum(n).alias(n) for n in NEW]), f"customers-{k}")
        discounts = _discounts(level, counts.once[k])
        tables = store.add(_seated(level, k, discounts, sweep), f"tables-{k}") if before else level.select(
            *keys, *CUSTOMERS, *[F.lit(1).cast("bigint").alias(t) for t in TABLES])
        levels.append((tables, discounts))
    return levels[::-1]


def _shares(level: DataFrame, length: int, discounts: list[float], counts: _Counts, whole: bool) -> DataFrame:
    """Weight of opening a table and number of guests by context: all contexts, or those that are sampled."""
    key, guests = f"c{length}", counts.guests[length]
    held = level.groupBy(key).agg(*[F.sum(name).alias(name) for name in (*TABLES, *CUSTOMERS)])
    return (guests if whole else guests.filter("sampled")).join(held, key, "left").select(
        key, *[(STRENGTH + d * (F.col("once") + F.coalesce(t, F.lit(0)))).alias(o)
               for d, t, o in zip(discounts, TABLES, OPENING, strict=True)],
        *[(STRENGTH + F.col("once") + F.coalesce(c, F.lit(0))).alias(e)
          for c, e in zip(CUSTOMERS, EVERYONE, strict=True)])


def _served(level: DataFrame, above: DataFrame, shares: DataFrame, length: int, discounts: list[float]) -> DataFrame:
    """``level`` with the probabilities ``p`` of its words and the weights ``new`` of opening a table."""
    parent = ["w", *CONTEXTS[:length - 1]]
    new = [F.col(o) * F.col(p) for o, p in zip(OPENING, P, strict=True)]
    # Most contexts have the same few shares, so rows with shares are shuffled in fewer bytes than rows with parents.
    return level.join(shares, f"c{length}").join(above.select(*parent, "count", *P), parent).select(
        "w", *CONTEXTS[:length], "count", *CUSTOMERS, *[n.alias(name) for n, name in zip(new, NEW, strict=True)],
        *[((F.col(c) - d * F.col(t) + n) / F.col(e)).alias(p)
          for c, d, t, n, e, p in zip(CUSTOMERS, discounts, TABLES, new, EVERYONE, P, strict=True)])


def _weighed(levels: list[tuple[DataFrame, list[float]]], counts: _Counts, store: _Tables,
             whole: bool) -> tuple[list[DataFrame], list[DataFrame], list[float]]:
    """Each level with ``p`` and ``new``, the totals of its contexts, and P(unseen) of every sample.

    Words that followed a context once are in it if ``whole``.
    """
    root, discounts = levels[0]
    total = root.agg(*[F.sum(c).alias(c) for c in (*CUSTOMERS, *TABLES)]).first()
    opening = [(STRENGTH + d * (counts.once[0] + (total[t] or 0))) / (counts.types + 1)
               for d, t in zip(discounts, TABLES, strict=True)]
    everyone = [STRENGTH + counts.once[0] + (total[c] or 0) for c in CUSTOMERS]
    if whole:
        root = root.unionByName(counts.met_once(0))
    out, contexts = [store.add(root.join(counts.grams[0].select("w", F.col("times").alias("count")), "w").select(
        "w", "count", *[F.lit(o).alias(n) for o, n in zip(opening, NEW, strict=True)],
        *[((F.col(c) - d * F.col(t) + o) / e).alias(p)
          for c, d, t, o, e, p in zip(CUSTOMERS, discounts, TABLES, opening, everyone, P, strict=True)]), "words")], []
    for k, (level, discounts) in enumerate(levels[1:], 1):
        contexts.append(store.add(_shares(level, k, discounts, counts, whole), f"contexts-{k}"))
        dishes = _served(level.unionByName(counts.met_once(k)) if whole else level, out[-1], contexts[-1], k, discounts)
        # Nobody sits down again in a whole model, so it needs no weights.
        out.append(store.add(dishes.drop(*CUSTOMERS, *(NEW if whole else [])), f"dishes-{k}"))
    return out, contexts, [o / e for o, e in zip(opening, everyone, strict=True)]


def _mean(numbers: list[Column]) -> Column:
    return reduce(add, numbers) / len(numbers)


def fit_language_model(docs: DataFrame) -> LanguageModel:
    """Learn from every row of ``docs`` (``text``); null texts count as empty."""
    store = _Tables(docs.sparkSession)
    counts = _counted(docs.select(F.lit(None).cast("bigint").alias("doc_id"), text_bytes().alias("text")), store)
    lasting = list(store.held)
    store.keep(lasting)

    longest, one = CONTEXTS[-1], F.lit(1).cast("bigint")
    level = counts.grams[-1].filter("times > 1").select(
        "w", *CONTEXTS, *[F.col("times").alias(c) for c in CUSTOMERS], *[one.alias(t) for t in TABLES])
    discounts, above = _discounts(level, counts.once[-1]), []
    for sweep in range(SWEEPS + 1):
        if sweep:
            shares = _shares(level, CONTEXT_WORDS, discounts, counts, whole=False)
            level = store.add(_seated(_served(level, above[-1], shares, CONTEXT_WORDS, discounts),
                                      CONTEXT_WORDS, discounts, sweep), f"tables-{CONTEXT_WORDS}")
        above, contexts, unseen = _weighed(_parents(level, above, counts, store, sweep), counts, store,
                                           whole=sweep == SWEEPS)
        store.keep([*lasting, level, *above, *contexts])
    contexts.append(store.add(_shares(level, CONTEXT_WORDS, discounts, counts, whole=True),
                              f"contexts-{CONTEXT_WORDS}"))
    store.keep([counts.grams[-1], level, *above, *contexts])
    every = level.unionByName(counts.met_once(CONTEXT_WORDS))
    best = store.add(_served(every, above[-1], contexts[-1], CONTEXT_WORDS, discounts).select(
        "w", longest, F.log10(_mean([F.col(p) for p in P])).alias("log"), "count"), f"dishes-{CONTEXT_WORDS}")
    store.keep([*above, *contexts, best])

    def logs(k: int) -> DataFrame:
        return above[k].select("w", *CONTEXTS[:k][-1:], *[F.log10(p).alias(n) for p, n in zip(P, LOG, strict=True)],
                               "count")

    return LanguageModel(
        [best, *(logs(k) for k in range(CONTEXT_WORDS - 1, 0, -1))],
        [c.select(f"c{k}", *[F.log10(F.col(o) / F.col(e)).alias(n)
                             for o, e, n in zip(OPENING, EVERYONE, OTHER, strict=True)])
         for k, c in reversed(list(enumerate(contexts, 1)))],
        logs(0), counts.tokens, counts.types, [float(np.log10(p)) for p in unseen])


def _averaged(found: DataFrame, columns: list[str]) -> DataFrame:
    """``columns`` and ``log``, the log10 of the mean probability over all samples."""
    return found.select(*columns, F.log10(_mean([
        F.pow(F.lit(10.0), F.col(p) + F.col(n)) for p, n in zip(PASSED, LOG, strict=True)])).alias("log"))


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id, n_tokens, n_known, base_score, score`` for every row of ``docs``.

    ``score`` is the model's log10 probability of the text and its end,
    ``base_score`` that of smoothed word frequencies. A null text counts as
    empty and has its end only. Repeated rows are scored each.
    """
    left = grams(docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), text_bytes().alias("text")))
    tokens = ["row", "doc_id", "times", "count"]
    scored, store = [], _Tables(docs.sparkSession)
    # Words that never followed a context go on to its parent.
    for k, dishes, contexts in zip(range(CONTEXT_WORDS, 0, -1), model.dishes, model.contexts, strict=True):
        onward = ["w", *CONTEXTS[:k]]  # only words that go on need these
        met = left.join(dishes, ["w", f"c{k}"], "left")
        met = store.add(met.withColumns({name: F.when(F.col("log").isNull(), F.col(name)) for name in onward}),
                        f"met-{k}")
        store.keep(store.held)
        found = met.filter(F.col("log").isNotNull())
        scored.append(found.select(*tokens, "log") if k == CONTEXT_WORDS else _averaged(found, tokens))
        passed = [F.lit(0.0) if k == CONTEXT_WORDS else F.col(p) for p in PASSED]
        left = met.filter(F.col("log").isNull()).join(contexts, f"c{k}", "left").select(
            "row", "doc_id", "w", *CONTEXTS[:k - 1], "times",
            *[(p + F.coalesce(o, F.lit(0.0))).alias(name) for p, o, name in zip(passed, OTHER, PASSED, strict=True)])
    scored.append(_averaged(left.join(model.words, "w", "left").select(
        *tokens, *PASSED, *[F.coalesce(name, F.lit(unseen)).alias(name)
                            for name, unseen in zip(LOG, model.unseen_by_sample, strict=True)]), tokens))
    scale = model.tokens + 0.5 * (model.types + 1)
    every = reduce(DataFrame.unionByName, scored)
    return every.groupBy("row").agg(
        F.min("doc_id").alias("doc_id"), F.sum("times").alias("n_tokens"),
        F.sum(F.when(F.col("count").isNotNull(), F.col("times")).otherwise(0)).alias("n_known"),
        F.sum(F.col("times") * F.log10((F.coalesce("count", F.lit(0)) + 0.5) / F.lit(scale))).alias("base_score"),
        F.sum(F.col("times") * F.col("log")).alias("score")).drop("row")
