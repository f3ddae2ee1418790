"""Train word translation probabilities t(target word | source word) with IBM Model 1 (Brown et al. 1993).

The probability table grows with the corpus, so it must never have to fit on one machine. A target word's likelihood
depends only on that word's probabilities, so the corpus is partitioned once into blocks by target word and each block
holds its own part of the table. Block size is bounded: high-frequency words are salted across several blocks. In each
epoch, blocks then exchange only the totals per source word and the counts of those frequent words. Blocks and
checkpoints use the same bucketing, so each is written once and neither is ever shuffled.

A checkpoint is as large as the model, so a run retains only two on disk, and every step cleans up its shuffle files.
"""

from __future__ import annotations

import logging
import math
import sys
from dataclasses import dataclass, field
from functools import cached_property, partial
from itertools import pairwise

from pyspark.sql import (
    Column,
    DataFrame,
    GroupedData,
    Observation,
    SparkSession,
    Window,
)
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    broadcast,
    ceil,
    col,
    collect_list,
    desc,
    explode,
    expr,
    inline,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    when,
)

from pairloom.functions.ngrams import metric_tokens
from pairloom.operators import word_blocks
from pairloom.operators.corpus import SIDES, drop_missing
from pairloom.operators.layout import (
    get_heap_bytes_per_core,
    is_small,
    short_lived_shuffles,
    repartition_if_small,
)
from pairloom.operators.skew import join_word_list
from pairloom.operators.word_blocks import (
    BLOCK_SCHEMA,
    CELL_SCHEMA,
    ENTRY_SCHEMA,
    STATE_SCHEMA,
)
from pairloom.sources.buckets import BucketSpec
from pairloom.sources.folders import (
    SUCCESS_MARKER,
    is_complete,
    make_unique_path,
    remove_temp_dir,
    scratch_folder,
    store,
)
from pairloom.sources.results import NumberedParts
from pairloom.sources.splits import TRAIN, VALIDATION

log = logging.getLogger(__name__)

MIN_POSITIVE_PROBABILITY = sys.float_info.min

# Each block is a single multi-megabyte row, and Parquet readers load all rows of a small file at once.
_BLOCK_WRITE_OPTIONS = {
    "maxRecordsPerFile": 1,
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 1,
    "parquet.enable.dictionary": False,
    "parquet.column.statistics.enabled": False,
}
_BLOCKS_PER_TASK = 4
_MAX_LINKS_PER_BLOCK = 4_000_000
# A link takes up to about 15 bytes, and joins, Arrow and Parquet each hold copies of its row.
_HEAP_BYTES_PER_LINK = 256
# Maximum fraction of the intended block size that one target word may occupy, which limits skew between blocks.
_WORD_SHARE_OF_BLOCK = 1 / 8
# Links take about three times as much space in a shuffle as in packed blocks, so blocks are built in several waves.
_MAX_WAVES = 4
_LOSS_SCHEMA = "epoch int, split string, n_words bigint, loss double"


@dataclass(frozen=True)
class WordModelTraining:
    """A training run that checkpoints to ``folder`` after every epoch and resumes from the latest checkpoint.

    ``pairs`` has the columns ``split``, ``input`` and ``output``. The train split is used for fitting; all other pairs
    are used only for validation. ``start`` is the ``table`` of a previous run to warm-start from. Each folder must be
    used with only one dataset. Unless ``links_per_block`` is set, block size is derived from the memory per task.

    Losses are retained for all epochs. Of the checkpoints written by this instance, the last two are retained, plus
    any that a ``table`` reads. Checkpoints from previous runs are never deleted.
    """

    pairs: DataFrame
    folder: str
    start: DataFrame | None = None
    links_per_block: int | None = None
    _removable: dict[int, str] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    def train(self, epochs: int) -> None:
        """Train up to a total of ``epochs`` epochs, resuming from the latest checkpoint."""
        if epochs > self._epochs.last():
            self._state_after(epochs)

    def losses(self, epochs: int) -> DataFrame:
        """Return the target word count and mean negative log-likelihood per epoch and split."""
        self.train(epochs)
        for epoch in range(1, epochs + 1):
            self._save_losses(epoch)
        return self._losses.read(range(1, epochs + 1))

    def table(
        self, epochs: int, min_probability: float = MIN_POSITIVE_PROBABILITY
    ) -> DataFrame:
        """Return ``source_word``, ``target_word`` and ``probability`` after ``epochs``, omitting zeros by default."""
        if epochs < 1:
            raise ValueError("Training takes at least one epoch.")
        state_path = self._state_after(epochs - 1)
        self._removable.pop(epochs - 1, None)
        input_df = self._with_counts(self._spelled_cells(), state_path)
        return input_df.mapInArrow(
            partial(word_blocks.entries, min_probability=min_probability), ENTRY_SCHEMA
        )

    def _state_after(self, epochs: int) -> str:
        """Return the checkpoint path for epoch ``epochs``, training from the latest checkpoint at or before it."""
        last_epoch = max(
            (epoch for epoch in self._epochs.numbers() if epoch <= epochs), default=0
        )
        path = self._epochs.path(last_epoch) if last_epoch else self._first_state()
        for epoch in range(last_epoch + 1, epochs + 1):
            self._remove_own_state(epoch - 2)
            input_df = self._with_counts(
                self._blocks.select(*word_blocks.LAYOUT_COLUMNS), path
            )
            state_df = input_df.mapInArrow(word_blocks.advance, STATE_SCHEMA)
            path = self._save_state(state_df, epoch, self._epochs.path(epoch))
            log.info("Saved epoch %d under %s.", epoch, self.folder)
        return path

    def _save_state(self, state_df: DataFrame, epoch: int, path: str) -> str:
        with short_lived_shuffles(self.pairs.sparkSession):
            self._buckets.write(
                state_df.withColumn("epoch", lit(epoch)), path, **_BLOCK_WRITE_OPTIONS
            )
        self._removable[epoch] = path
        return path

    def _remove_own_state(self, epoch: int) -> None:
        if path := self._removable.pop(epoch, None):
            if epoch:
                self._save_losses(epoch)
            # Delete the success marker first, so a partially deleted checkpoint is never treated as complete.
            remove_temp_dir(self.pairs.sparkSession, f"{path}/{SUCCESS_MARKER}")
            remove_temp_dir(self.pairs.sparkSession, path)

    def _save_losses(self, epoch: int) -> None:
        """Aggregate an epoch's per-block losses from its checkpoint and save them, unless already saved."""
        if is_complete(self.pairs.sparkSession, self._losses.path(epoch)):
            return
        block_losses_df = self._epochs.read([epoch]).select("epoch", inline("losses"))
        split = when(col("trains"), TRAIN).otherwise(VALIDATION)
        losses_df = block_losses_df.groupBy("epoch", split.alias("split")).agg(
            F.sum("n_words").alias("n_words"),
            (F.sum("loss_sum") / F.sum("n_words")).alias("loss"),
        )
        self._losses.write(epoch, losses_df)

    def _with_counts(self, layouts_df: DataFrame, state_path: str) -> DataFrame:
        """Join each block to its expected counts and aggregated sums from the checkpoint at ``state_path``."""
        state_df = self._buckets.read(state_path, STATE_SCHEMA)
        partials_by_shard = self._by_shard(
            state_df.select("block", inline("partial_sums"))
        )
        totals_df = partials_by_shard.applyInArrow(
            word_blocks.add_up, word_blocks.TOTALS_SCHEMA
        )
        joined_df = layouts_df.join(
            state_df.select("block", "expected").hint("shuffle_hash"), "block", "left"
        )
        return self._with_packets(joined_df, totals_df, "sums")

    def _spelled_cells(self) -> DataFrame:
        """Return each block's cells with its ``target_words`` and its resolved source words as ``spellings``."""
        cells_df = self._blocks.select(*word_blocks.CELL_COLUMNS, "target_words")
        requests_df = cells_df.drop("target_words").mapInArrow(
            word_blocks.ask_spellings, word_blocks.WORD_REQUEST_SCHEMA
        )
        vocabulary_df = self.pairs.sparkSession.read.parquet(
            f"{self.folder}/vocabulary"
        )
        words_by_shard = self._by_shard(
            vocabulary_df.withColumn("shard", col("source_id") % self._buckets.count)
        )
        responses_df = (
            self._by_shard(requests_df)
            .cogroup(words_by_shard)
            .applyInArrow(word_blocks.spell, word_blocks.WORD_RESPONSE_SCHEMA)
        )
        return self._with_packets(cells_df, responses_df, "spellings")

    def _by_shard(self, df: DataFrame) -> GroupedData:
        return df.repartition(self._buckets.count, "shard").groupBy("shard")

    def _with_packets(
        self, blocks_df: DataFrame, packets_df: DataFrame, name: str
    ) -> DataFrame:
        """Add an array column ``name`` containing each block's packets, sorted by shard."""
        sorted_packets = sort_array(
            collect_list(struct(*packets_df.drop("block").columns))
        ).alias(name)
        block_packets_df = (
            packets_df.repartition(self._buckets.count, "block")
            .groupBy("block")
            .agg(sorted_packets)
        )
        return blocks_df.join(block_packets_df.hint("shuffle_hash"), "block", "left")

    @property
    def _epochs(self) -> NumberedParts:
        return NumberedParts(
            self.pairs.sparkSession,
            f"{self.folder}/epochs",
            f"{STATE_SCHEMA}, epoch int",
        )

    @property
    def _losses(self) -> NumberedParts:
        return NumberedParts(
            self.pairs.sparkSession, f"{self.folder}/losses", _LOSS_SCHEMA
        )

    @cached_property
    def _buckets(self) -> BucketSpec:
        """The blocks' bucket spec, with one bucket per shard. Builds the blocks first if needed."""
        spark = self.pairs.sparkSession
        path = f"{self.folder}/blocks"
        if not is_complete(spark, path):
            self._make_blocks(path)
        first_row = (
            spark.read.schema("n_shards int, expected binary").parquet(path).first()
        )
        if first_row and (first_row.n_shards is None or first_row.expected is not None):
            raise ValueError(
                f"{self.folder} holds checkpoints in an earlier layout. Train in a new folder."
            )
        return BucketSpec(spark, "block", first_row.n_shards if first_row else 1)

    @cached_property
    def _blocks(self) -> DataFrame:
        return self._buckets.read(f"{self.folder}/blocks", BLOCK_SCHEMA)

    def _make_blocks(self, path: str) -> None:
        spark = self.pairs.sparkSession
        observation = Observation()
        links_per_block = self.links_per_block or _get_max_links_per_block(spark)
        n_cores = spark.sparkContext.defaultParallelism
        max_links_per_word = links_per_block * _WORD_SHARE_OF_BLOCK
        link_count_metric = expr(
            "coalesce(sum(bigint(n_sources) * size(target_counts)), 1) AS n_links"
        )
        with scratch_folder(spark, "word-counts") as temp_dir, short_lived_shuffles(
            spark
        ):
            deduped_df = store(
                _deduplicate_pairs(self.pairs).observe(observation, link_count_metric),
                f"{temp_dir}/pairs",
                compression="zstd",
            )
            # Use smaller blocks for a small corpus, so that every core gets one.
            n_links = observation.get["n_links"]
            n_blocks = math.ceil(
                max(
                    n_links / links_per_block,
                    min(n_cores, n_links / max_links_per_word),
                )
            )
            n_tasks = max(min(2 * n_cores, n_blocks), n_blocks // _BLOCKS_PER_TASK)

            vocabulary_df = store(
                _build_source_vocabulary(deduped_df, n_tasks),
                f"{self.folder}/vocabulary",
            )
            frequent_df = store(
                _find_frequent_targets(deduped_df, max_links_per_word, n_tasks),
                f"{temp_dir}/frequent_words",
            )
            packed_df = store(
                _with_packed_sources(deduped_df, vocabulary_df, n_tasks),
                f"{temp_dir}/packed",
                compression="zstd",
            )
            n_frequent_links = frequent_df.agg(F.sum("n_links")).first()[0] or 0
            contexts_df = _assign_blocks(
                packed_df,
                frequent_df,
                n_blocks,
                round(n_blocks * n_frequent_links / n_links),
            )
            wave_dfs = [
                _pack_blocks(contexts_df, block_ids, n_tasks)
                for block_ids in _plan_waves(n_blocks, n_cores)
            ]
            BucketSpec(spark, "block", n_tasks).write_in_turn(
                wave_dfs, path, **_BLOCK_WRITE_OPTIONS
            )

    def _first_state(self) -> str:
        """Return the path of the initial (epoch 0) state, writing it if needed."""
        layouts_df = self._blocks.select(*word_blocks.LAYOUT_COLUMNS)
        if self.start is None:
            path = self._epochs.path(0)
            if is_complete(self.pairs.sparkSession, path):
                return path
            return self._save_state(
                layouts_df.mapInArrow(word_blocks.begin, STATE_SCHEMA), 0, path
            )
        known_entries_agg = expr("collect_list(struct(cell, probability)) AS known")
        with scratch_folder(self.pairs.sparkSession, "known-words") as temp_dir:
            known_df = (
                self._known_entries(temp_dir)
                .repartition(self._buckets.count, "block")
                .groupBy("block")
                .agg(known_entries_agg)
            )
            input_df = layouts_df.join(known_df.hint("shuffle_hash"), "block", "left")
            return self._save_state(
                input_df.mapInArrow(word_blocks.restart, STATE_SCHEMA),
                0,
                f"{self.folder}/start",
            )

    def _known_entries(self, temp_dir: str) -> DataFrame:
        """Return the cells that have a probability in the warm-start model.

        Most word pairs on either side of the join contain a word missing from the other side, so they are filtered out
        before the shuffle.
        """
        targets_df = self._blocks.select(explode("target_words").alias("target_word"))
        sources_df = self.pairs.sparkSession.read.parquet(f"{self.folder}/vocabulary")
        warm_start_df = _prefilter_by_word_hash(
            _prefilter_by_word_hash(self.start, sources_df, "source_word", temp_dir),
            targets_df,
            "target_word",
            temp_dir,
        )
        warm_start_df = store(warm_start_df, f"{temp_dir}/entries", compression="zstd")
        cells_df = self._spelled_cells().mapInArrow(word_blocks.all_cells, CELL_SCHEMA)
        cells_df = _prefilter_by_word_hash(
            _prefilter_by_word_hash(cells_df, warm_start_df, "source_word", temp_dir),
            warm_start_df,
            "target_word",
            temp_dir,
        )
        return cells_df.join(
            warm_start_df.hint("merge"), ["source_word", "target_word"]
        )


def _prefilter_by_word_hash(
    df: DataFrame, other_df: DataFrame, word_col: str, temp_dir: str
) -> DataFrame:
    """Prefilter ``df`` with a semi-join on the ``word_col`` hashes of ``other_df``, if small enough to broadcast."""
    path = make_unique_path(df.sparkSession, "hashes", temp_dir)
    hashes_df = store(other_df.select(F.hash(word_col).alias("hash")).distinct(), path)
    return (
        df.join(
            broadcast(hashes_df), F.hash(word_col) == hashes_df["hash"], "left_semi"
        )
        if is_small(hashes_df)
        else df
    )


def _get_max_links_per_block(spark: SparkSession) -> int:
    return min(
        _MAX_LINKS_PER_BLOCK, get_heap_bytes_per_core(spark) // _HEAP_BYTES_PER_LINK
    )


def _word_counts(text_col: str) -> Column:
    """Return a struct of a text's distinct lowercase ``words`` (space-separated) and their ``counts``."""
    count_words_udf = arrow_udf(
        word_blocks.count_words, "words string, counts array<int>"
    )
    # Mark the UDF nondeterministic so the optimiser cannot duplicate it in a filter.
    return count_words_udf.asNondeterministic()(
        array_join(metric_tokens(text_col), " ")
    )


def _deduplicate_pairs(pairs_df: DataFrame) -> DataFrame:
    """Deduplicate pairs, recording their ``copies`` and word counts, and drop pairs with an empty side."""
    deduped_df = (
        drop_missing(pairs_df)
        .groupBy((col("split") == TRAIN).alias("trains"), *SIDES)
        .count()
    )
    word_counts_df = repartition_if_small(deduped_df).withColumns(
        {side: _word_counts(side) for side in SIDES}
    )
    return word_counts_df.where("input.words != '' AND output.words != ''").selectExpr(
        "trains",
        "count AS copies",
        "input.words AS source_words",
        "input.counts AS source_counts",
        "size(input.counts) AS n_sources",
        "output.words AS target_words",
        "output.counts AS target_counts",
        "monotonically_increasing_id() AS pair_no",
    )


def _explode_words(pairs_df: DataFrame, side: str, *extra_cols: str) -> DataFrame:
    """Explode each pair into one row per ``source_word`` or ``target_word``, with ``repeats`` and ``extra_cols``."""
    explode_expr = f"inline(arrays_zip(split({side}_words, ' '), {side}_counts)) AS ({side}_word, repeats)"
    return pairs_df.selectExpr(*extra_cols, explode_expr)


def _word_ids(word_col: str, frequency_col: str, n_partitions: int) -> Column:
    """Assign unique positive ids, smallest for the most frequent words, ranking each hash partition independently."""
    partition_id = pmod(F.hash(word_col), lit(n_partitions))
    return (
        (
            row_number().over(
                Window.partitionBy(partition_id).orderBy(desc(frequency_col), word_col)
            )
            - 1
        )
        * n_partitions
        + partition_id
        + 1
    )


def _build_source_vocabulary(pairs_df: DataFrame, n_tasks: int) -> DataFrame:
    word_counts_df = _explode_words(pairs_df, "source").groupBy("source_word").count()
    return word_counts_df.select(
        "source_word", _word_ids("source_word", "count", n_tasks).alias("source_id")
    )


def _find_frequent_targets(
    pairs_df: DataFrame, max_links_per_word: float, n_tasks: int
) -> DataFrame:
    """Return target words whose ``n_links`` exceeds the per-block limit, with their ``n_parts`` and ``shared_id``."""
    link_counts_df = (
        _explode_words(pairs_df, "target", "n_sources")
        .groupBy("target_word")
        .agg(F.sum("n_sources").alias("n_links"))
    )
    frequent_df = link_counts_df.withColumn(
        "n_parts", ceil(col("n_links") / max_links_per_word)
    ).where("n_parts > 1")
    return frequent_df.withColumn(
        "shared_id", _word_ids("target_word", "n_parts", n_tasks)
    )


def _with_packed_sources(
    pairs_df: DataFrame, vocabulary_df: DataFrame, n_tasks: int
) -> DataFrame:
    pack_udf = arrow_udf(word_blocks.pack_sources, word_blocks.SOURCES_SCHEMA)
    source_ids_df = join_word_list(
        _explode_words(pairs_df, "source", "pair_no"),
        vocabulary_df,
        "source_word",
        "left",
    )
    agg_exprs = collect_list("source_id").alias("ids"), collect_list("repeats").alias(
        "counts"
    )
    aggregated_df = (
        source_ids_df.repartition(n_tasks, "pair_no").groupBy("pair_no").agg(*agg_exprs)
    )
    sources_df = aggregated_df.select(
        "pair_no", pack_udf("ids", "counts").alias("sources")
    )
    targets_df = pairs_df.drop("source_words", "source_counts", "n_sources")
    return targets_df.repartition(n_tasks, "pair_no").join(
        sources_df.hint("merge"), "pair_no"
    )


def _assign_blocks(
    pairs_df: DataFrame, frequent_df: DataFrame, n_blocks: int, n_shared_blocks: int
) -> DataFrame:
    """Return one row per distinct (pair, target word), with its assigned block id.

    The first ``n_shared_blocks`` blocks are reserved for frequent words, so they need no totals per source word.
    """
    contexts_df = _explode_words(
        pairs_df, "target", "pair_no", "trains", "copies", "sources"
    )
    salted_block_expr = f"pmod(hash(target_word) + pmod(xxhash64(pair_no), n_parts), {max(n_shared_blocks, 1)})"
    unsalted_block_expr = f"{n_blocks - 1} - pmod(hash(target_word), {max(n_blocks - n_shared_blocks, 1)})"
    return join_word_list(contexts_df, frequent_df, "target_word", "left").selectExpr(
        f"int(if(n_parts IS NULL, {unsalted_block_expr}, {salted_block_expr})) AS block",
        "target_word",
        "coalesce(shared_id, 0) AS shared_id",
        "trains",
        "copies * repeats AS count",
        "sources.*",
    )


def _plan_waves(n_blocks: int, n_cores: int) -> list[range]:
    """Split block ids into waves that are built together. All but the last have a multiple of ``n_cores`` blocks."""
    wave_size = n_cores * math.ceil(n_blocks / (n_cores * _MAX_WAVES))
    return [
        range(*bounds)
        for bounds in pairwise([*range(0, n_blocks, wave_size), n_blocks])
    ]


def _pack_blocks(contexts_df: DataFrame, block_ids: range, n_shards: int) -> DataFrame:
    """Build the blocks in ``block_ids``, using one task per block."""
    partitioned_df = contexts_df.where(
        col("block").between(block_ids[0], block_ids[-1])
    ).repartitionById(len(block_ids), "block")
    return partitioned_df.groupBy("block").applyInArrow(
        lambda contexts: word_blocks.pack_block(contexts, n_shards), BLOCK_SCHEMA
    )
