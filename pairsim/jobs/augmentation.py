"""Jobs for training set augmentation and paraphrasing by back-translation."""

import math
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairsim.background import BackgroundTasks
from pairsim.defaults import SEED, TEXT_COLUMNS
from pairsim.functions.numbers import format_plain_decimal
from pairsim.functions.text import has_words
from pairsim.operators.augment import METHODS, RATE, augment_pairs
from pairsim.operators.lookup import lookup_join
from pairsim.operators.pairs import filter_splits, explode_sentences, usable
from pairsim.operators.selection import union_all
from pairsim.operators.side_table import MaterializedTable
from pairsim.operators.translation import HOME_LANG, PIVOT_LANGS, in_direction
from pairsim.sources.buckets import slot_for_key, slot_ranges
from pairsim.sources.keyed_table import KeyedTable
from pairsim.sources.logs import process_log_increment
from pairsim.sources.scratch import temporary_scratch
from pairsim.sources.sinks import COMPACT_CODEC, write_csv, write_table

# Factory called in each task with (from_lang, to_lang); load models or open clients here. It returns a
# function that translates a list of texts. A null or blank result counts as a failed call.
Translator = Callable[[str, str], Callable[[list[str]], Sequence[str | None]]]

STORE_SCHEMA = "from_lang STRING, to_lang STRING, text STRING, translation STRING, given BOOLEAN, translation_no LONG"
TRANSLATION_COLUMNS = ("text", "translation", "given")

# Only input translations have a translation_no, so the order of precedence is: the latest input translation,
# then a translator result, then the null from a failed call.
PRECEDENCE_COLUMNS = ("translation_no", "translation")


def augment_training_set(
    pairs: DataFrame,
    synonyms: DataFrame | None,
    translations: DataFrame | None,
    out_dir: str,
    methods: Sequence[str] = METHODS,
    copies: int = 1,
    rate: float = RATE,
    seed: int = SEED,
) -> DataFrame:
    """Generate augmented variants of the usable train pairs. Other splits are not augmented.

    Writes all variants to `out_dir/variants` and returns that table. Variants flagged as `kept` are also written
    to `out_dir/train` as CSV for `train_job`, each with a unique id, its parent pair and its augmentation method.
    """
    train_pairs = usable(pairs, "train").select("pair_no", *TEXT_COLUMNS, "label")
    variants = augment_pairs(
        train_pairs, synonyms, translations, methods, copies, rate, seed
    )
    stored_variants = write_table(
        variants, f"{out_dir}/variants", compression=COMPACT_CODEC
    )
    records = stored_variants.filter("kept").select(
        F.concat_ws("-", "pair_no", "method", "copy").alias("id"),
        *TEXT_COLUMNS,
        format_plain_decimal("label").alias("label"),
        F.col("pair_no").alias("parent"),
        "method",
    )
    write_csv(records, f"{out_dir}/train")
    return stored_variants


def _sort_by_slot(texts: DataFrame, name: str) -> MaterializedTable:
    """Materialize rows sorted by their text's hash `slot` within each partition, so slot filters can skip pages."""
    return MaterializedTable(
        texts.withColumn("slot", slot_for_key(["text"])).sortWithinPartitions("slot"),
        name,
    )


class BackTranslation:
    """Paraphrases sentences through a pivot language, calling the translator only on cache misses to limit cost.

    `out_dir/store` holds one auto-compacting cache table per direction, keyed by text. Each run first upserts the
    rows added to `translations` since the last run, overriding older entries and translator results. Deletes from
    `translations` are not propagated. Each translation pass then scans only the buckets for its input texts, once,
    and shuffles only the matching rows. New results are committed every `texts_per_commit` texts, so an interrupted
    run loses at most that many. Failed calls are stored with a null translation and retried on later runs.
    """

    def __init__(
        self,
        translations: DataFrame,
        translator: Translator,
        out_dir: str,
        pivot: str = PIVOT_LANGS[0],
        source_lang: str = HOME_LANG,
        batch_size: int = 64,
        texts_per_commit: int = 10_000_000,
        texts_per_bucket: int = 2_000_000,
    ):
        if pivot == source_lang:
            raise ValueError(f"the pivot language must differ from {source_lang!r}")
        self.translations = translations
        self.translator = translator
        self.out_dir = out_dir
        self.outward = (source_lang, pivot)
        self.homeward = (pivot, source_lang)
        self.batch_size = batch_size
        self.texts_per_commit = texts_per_commit
        self.texts_per_bucket = texts_per_bucket

    def store(self, from_lang: str, to_lang: str) -> KeyedTable:
        """Return the job's translation cache table for one direction."""
        spark = self.translations.sparkSession
        path = f"{self.out_dir}/store/{from_lang}/{to_lang}"
        return KeyedTable(
            spark,
            path,
            STORE_SCHEMA,
            ["text"],
            PRECEDENCE_COLUMNS,
            self.texts_per_bucket,
        )

    @temporary_scratch()
    def run(self, pairs: DataFrame) -> DataFrame:
        """Write and return `out_dir/paraphrases`, one row per distinct non-blank train sentence.

        Columns: sentence, pivot_text, paraphrase, forward_stored and backward_stored. The last two flag whether
        that direction's translation came from the input table. If a call failed, its output text is null.
        """
        with BackgroundTasks(pairs.sparkSession) as merge_tasks:
            for direction in (self.outward, self.homeward):
                merge_tasks.start(self._catch_up, *direction)
            forward = self._hop(
                explode_sentences(filter_splits(pairs, "train")),
                *self.outward,
                merge_tasks,
            )
            backward = self._hop(
                forward.select("translation").dropna(), *self.homeward, merge_tasks
            )
            backward_lookup = backward.select("text", F.struct("translation", "given"))
            paraphrases = lookup_join(
                forward, backward_lookup, {"back": "translation"}, "text"
            ).selectExpr(
                "text AS sentence",
                "translation AS pivot_text",
                "back.translation AS paraphrase",
                "given AS forward_stored",
                "coalesce(back.given, false) AS backward_stored",
            )
            return write_table(
                paraphrases, f"{self.out_dir}/paraphrases", compression=COMPACT_CODEC
            )

    def _catch_up(self, from_lang: str, to_lang: str) -> None:
        """Incrementally upsert new input translations into this direction's cache."""
        store = self.store(from_lang, to_lang)

        def upsert(new_rows: DataFrame) -> None:
            store.merge(
                new_rows.filter(has_words("translation")).withColumn(
                    "given", F.lit(True)
                )
            )

        process_log_increment(
            in_direction(self.translations, from_lang, to_lang),
            "translation_no",
            f"{store.path}/marks",
            upsert,
        )

    def _hop(
        self,
        texts: DataFrame,
        from_lang: str,
        to_lang: str,
        merge_tasks: BackgroundTasks,
    ) -> DataFrame:
        """Return `text`, `translation` and `given` for each distinct text, translating and storing cache misses."""
        store = self.store(from_lang, to_lang)
        requested = _sort_by_slot(texts.toDF("text").distinct(), "wanted")
        merge_tasks.wait()
        cached = _sort_by_slot(
            store.find(requested).select(*TRANSLATION_COLUMNS).dropna(), "known"
        )

        n_missing = requested.n_rows - cached.n_rows
        results = [cached.rows]
        store.make_room(n_missing)
        for slots in slot_ranges(math.ceil(n_missing / self.texts_per_commit)):
            in_range = F.col("slot").between(slots[0], slots[-1])
            cache_hits = (
                cached
                if cached.is_small
                else MaterializedTable(
                    cached.rows.filter(in_range).select("text"), "answered"
                )
            )
            cache_misses = cache_hits.join_sparsely(
                requested.rows.filter(in_range), ["text"], "anti"
            )
            results.append(
                store.add(
                    cache_misses,
                    lambda df: self._answers(df, from_lang, to_lang),
                    slots,
                )
            )
        return union_all(df.select(*TRANSLATION_COLUMNS) for df in results)

    def _answers(self, texts: DataFrame, from_lang: str, to_lang: str) -> DataFrame:
        """Translate each text and return rows matching `STORE_SCHEMA`."""
        translated = texts.select(
            F.lit(from_lang).alias("from_lang"),
            F.lit(to_lang).alias("to_lang"),
            "text",
            self._translation(from_lang, to_lang).alias("translation"),
            F.lit(False).alias("given"),
            F.lit(None).cast("long").alias("translation_no"),
        )
        return translated.withColumn(
            "translation", F.when(has_words("translation"), F.col("translation"))
        )

    def _translation(self, from_lang: str, to_lang: str) -> Column:
        translator = self.translator
        batch_size = self.batch_size

        @F.arrow_udf("string")
        def translate(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            translate_chunk = translator(from_lang, to_lang)
            for texts in batches:
                chunks = (
                    texts.slice(start, batch_size).to_pylist()
                    for start in range(0, len(texts), batch_size)
                )
                yield pa.array(
                    [
                        translation
                        for chunk in chunks
                        for translation in translate_chunk(chunk)
                    ],
                    pa.utf8(),
                )

        # Mark the UDF as nondeterministic, or Spark may call the translator once per reference to its result.
        return translate.asNondeterministic()("text")
