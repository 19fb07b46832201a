"""SentencePiece encoding and decoding, with the segmentation lattice built from DataFrame operations.

Each distinct word is exploded into its substrings, which are joined to the piece table. The matches form the
edges of the word's lattice, and a higher-order `aggregate` reduces them to the best path (Viterbi).

A unigram model selects the highest-scoring path. BPE scores are merge ranks and cannot be meaningfully summed,
so under BPE an edge may follow another only if no merge across their boundary would have been applied first.
Exactly one path meets this constraint: the one BPE merging produces. In both cases the ids match SentencePiece.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from marketloom.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    segment_sums,
    chunk_ranges,
)
from marketloom.llm.frames import id_and_text, staged, stored, write_table
from marketloom.llm.parcels import (
    CHUNK_BYTES,
    DocumentChunk,
    Splitter,
    iter_rows,
    join_lexicon,
    pack_chunks,
    attach_lookup_results,
    unpack_word_lists,
)
from marketloom.llm.piece_model import NEVER_MERGED, SPACE_MARK, PieceModel
from marketloom.llm.texts import (
    from_byte_buffers,
    split_at_word_starts,
    list_lengths,
    to_byte_buffers,
)
from marketloom.runtime.scratch import create_scratch_folder, scratch_scope
from marketloom.runtime.session import get_task_count

# The path search is quadratic in word length. Longer words are rare and fall back to the SentencePiece library.
MAX_LATTICE_LENGTH = 128
# Look up words in several passes, each over a subset of the chunks, to reduce peak shuffle disk usage.
LOOKUP_WAVES = 3
# Small enough for a task to sort its lattice edges in memory.
WORDS_PER_TASK = 40_000
IDS_PER_BLOCK = 1 << 20
# The seed used by Spark's `xxhash64`.
_SPARK_SEED = 42


def _char_pair_keys(text: str) -> np.ndarray:
    """Pack each character and its successor into an integer key."""
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.int64)
    return code_points << 32 | np.roll(code_points, -1)


def lattice_nodes(word: Column, model: PieceModel) -> Column:
    """Return the positions in a word where a piece may start or end. For a unigram model, all positions qualify.

    Two characters are guaranteed to merge if their merge outranks every other merge that could consume either one.
    The position between them needs no node, which prunes about half of the lattice edges.
    """
    merges = model.pieces.drop_null().sort_by("rank").select(["piece", "seam", "rank"])
    bigrams = "".join(
        piece[split - 1 : split + 1]
        for piece, split in zip(*merges.select([0, 1]).to_pydict().values())
    )
    keys, ranks = np.append(_char_pair_keys(bigrams)[::2], 2**62), np.append(
        merges["rank"], NEVER_MERGED
    )
    is_pair = np.append(pc.equal(pc.utf8_length(merges["piece"]), 2), False)
    keys, first_indices, inverse_indices = np.unique(
        keys, return_index=True, return_inverse=True
    )
    min_ranks = ranks[first_indices]
    pair_ranks = np.full(len(keys), NEVER_MERGED)
    pair_ranks[inverse_indices[is_pair]] = ranks[is_pair]

    def find_nodes(words: pa.Array) -> pa.Array:
        lengths = pc.utf8_length(words).to_numpy()
        pairs = _char_pair_keys("".join(words.to_pylist()))
        positions = concat_ranges(1, lengths)
        indices = np.searchsorted(keys, pairs)
        can_merge = (keys[indices] == pairs) & (positions < np.repeat(lengths, lengths))
        min_rank, pair_rank = (
            np.where(can_merge, table[indices], NEVER_MERGED)
            for table in (min_ranks, pair_ranks)
        )
        is_node = pair_rank >= np.minimum(np.roll(min_rank, 1), np.roll(min_rank, -1))
        return to_list_array(
            positions[is_node].astype(np.int32),
            segment_sums(is_node, lengths, np.int64),
        )

    return F.array_prepend(F.arrow_udf(find_nodes, "array<int>")(word), 0)


def lattice_edges(words: DataFrame, model: PieceModel) -> DataFrame:
    """Return an `edge` for each piece between two `nodes` of a `word`, and for each out-of-vocabulary character.

    The edge id of an out-of-vocabulary character is its negated 1-based position.
    """
    max_piece_length = pc.max(pc.utf8_length(model.pieces["piece"])).as_py()
    start, end = F.col("start"), F.col("end")
    substrings = (
        words.select("word", "nodes", F.posexplode("nodes").alias("target", "end"))
        .select("word", "target", end, F.posexplode("nodes").alias("source", "start"))
        .filter((end - start).between(1, max_piece_length))
        .withColumn("piece", F.col("word").substr(start + 1, end - start))
    )
    matched = substrings.join(
        F.broadcast(words.sparkSession.createDataFrame(model.pieces)), "piece", "left"
    )
    edge = F.struct(
        end,
        start,
        "target",
        "source",
        F.coalesce("id", -end).alias("id"),
        F.coalesce("score", F.lit(model.unknown_score)).alias("score"),
        (start + F.col("seam")).alias("seam"),
        "rank",
        "heads",
        "tails",
    )
    return matched.filter(F.col("id").isNotNull() | (end - start == 1)).select(
        "word", edge.alias("edge")
    )


def _pending_merges(merges: Column, edge: Column) -> Column:
    """Return the merges across the end of `edge` that apply before their left operand is merged within its piece."""

    def is_pending(merge: Column) -> Column:
        left_merge_rank = F.get(edge["tails"], merge["seam"] - merge["start"] - 1)
        return (merge["seam"] == edge["end"]) & (merge["rank"] < left_merge_rank)

    return F.filter(merges, is_pending)


def _is_preempted(pending_merges: Column, edge: Column) -> Column:
    """Check whether a pending merge would consume a prefix of `edge` before its piece is fully merged."""

    def preempts_edge(merge: Column) -> Column:
        return (merge["end"] <= edge["end"]) & (
            merge["rank"] <= F.get(edge["heads"], merge["end"] - merge["seam"] - 1)
        )

    return F.exists(pending_merges, preempts_edge)


def _best_path(edges: Column, merges: Column) -> Column:
    """Run Viterbi over edges sorted by end position and return the ids on the best path to the final node."""

    def make_path(score: Column, ids: Column, pending_merges: Column) -> Column:
        return F.array(
            F.struct(
                score.alias("score"),
                ids.alias("ids"),
                pending_merges.alias("open_merges"),
            )
        )

    def relax_edge(paths: Column, edge: Column) -> Column:
        prefix = paths[edge["source"]]
        score = prefix["score"] + edge["score"]
        is_better = (F.size(paths) == edge["target"]) | (
            score > paths[edge["target"]]["score"]
        )
        candidate = make_path(
            score,
            F.concat(prefix["ids"], F.array(edge["id"])),
            _pending_merges(merges, edge),
        )
        updated = F.concat(F.slice(paths, 1, edge["target"]), candidate)
        return F.when(
            is_better & ~_is_preempted(prefix["open_merges"], edge), updated
        ).otherwise(paths)

    initial_paths = make_path(
        F.lit(0.0), F.array().cast("array<int>"), F.slice(merges, 1, 0)
    )
    return F.aggregate(
        edges, initial_paths, relax_edge, lambda paths: F.element_at(paths, -1)["ids"]
    )


def _unknown_ids(character: Column, model: PieceModel) -> Column:
    if not model.byte_ids:
        return F.array(F.lit(model.unknown_id))
    byte_ids = F.lit(np.array(model.byte_ids, np.int32))
    hex_bytes = F.regexp_extract_all(F.hex(character), F.lit(".."), 0)
    return F.transform(
        hex_bytes, lambda hex_byte: byte_ids[F.conv(hex_byte, 16, 10).cast("int")]
    )


def segment_words(words: DataFrame, model: PieceModel) -> DataFrame:
    """Compute the `ids` of each distinct `word` from its `nodes`. Input partitioned by word needs no shuffle."""

    def resolve_ids(edge_id: Column) -> Column:
        character = F.col("word").substr(-edge_id, F.lit(1))
        return F.when(edge_id >= 0, F.array(edge_id)).otherwise(
            _unknown_ids(character, model)
        )

    lattices = (
        lattice_edges(words, model)
        .groupBy("word")
        .agg(F.sort_array(F.collect_list("edge")).alias("edges"))
    )
    # Bind the merges to a lambda variable so that the filter is not re-evaluated at every step.
    merges = F.array(F.filter("edges", lambda edge: edge["seam"].isNotNull()))
    path = F.transform(
        merges, lambda bound_merges: _best_path(F.col("edges"), bound_merges)
    )[0]
    return lattices.select(
        "word", F.flatten(F.transform(path, resolve_ids)).alias("ids")
    )


def _segment_runs(long_words: DataFrame, model: PieceModel) -> DataFrame:
    model_proto = model.without_leading_space

    def encode_batch(words: pa.Array) -> pa.Array:
        ids = SentencePieceProcessor(model_proto=model_proto).encode(
            words.to_pylist(), num_threads=1
        )
        return pa.array(ids, pa.list_(pa.int32()))

    return long_words.select(
        "word", F.arrow_udf(encode_batch, "array<int>")("word").alias("ids")
    )


def _build_lexicon(chunks: DataFrame, model: PieceModel) -> DataFrame:
    """Materialise a lookup table that maps each distinct word in the chunks to its `ids`."""
    distinct_words = chunks.select(F.explode("words").alias("word")).distinct()
    with staged(
        distinct_words.withColumn("nodes", lattice_nodes(F.col("word"), model))
    ) as words:
        n_partitions = max(
            get_task_count(words.sparkSession),
            math.ceil(words.count() / WORDS_PER_TASK),
        )
        is_long = F.length("word") > MAX_LATTICE_LENGTH
        short_words = (
            words.filter(~is_long)
            .repartition(n_partitions, "word")
            .sortWithinPartitions("word")
        )
        return stored(
            segment_words(short_words, model).unionByName(
                _segment_runs(words.filter(is_long), model)
            )
        )


def make_word_splitter(model: PieceModel) -> Splitter:
    """Build a splitter that splits only at character boundaries no piece can span, which preserves the best path.

    A piece spanning two bytes either equals that pair or also contains the preceding or following byte.
    """
    pieces = [piece.encode() for piece in model.pieces["piece"].to_pylist()]
    is_unsplittable = np.zeros((256, 256), bool)
    is_unsplittable[:, 0x80:0xC0] = True
    is_unsplittable.flat[
        [int.from_bytes(piece) for piece in pieces if len(piece) == 2]
    ] = True
    trigrams = np.array(
        [
            *{
                int.from_bytes(piece[i : i + 3])
                for piece in pieces
                for i in range(len(piece) - 2)
            }
        ],
        int,
    )

    def is_word_start(text: np.ndarray) -> np.ndarray:
        is_in_piece = np.zeros(1 << 24, bool)
        is_in_piece[trigrams] = True
        pairs = np.roll(text, 1).astype(np.intp) << 8 | text
        matches_trigram = is_in_piece[pairs << 8 | np.roll(text, -1)]
        return ~(
            is_unsplittable.take(pairs) | matches_trigram | np.roll(matches_trigram, 1)
        )

    return lambda texts: split_at_word_starts(texts, is_word_start)


def _make_decoder(model: PieceModel) -> Callable[[pa.ListArray], pa.Array]:
    token_bytes = model.spellings
    unknown_id = model.unknown_id
    # When one of these pieces starts a text, its leading space is the dummy prefix added during encoding.
    has_dummy_prefix = np.zeros(len(token_bytes), bool)
    has_dummy_prefix[
        model.pieces.filter(pc.starts_with(model.pieces["piece"], " "))["id"].to_numpy()
    ] = model.adds_space

    def decode_ids(id_lists: pa.ListArray) -> pa.Array:
        token_ids = id_lists.flatten().fill_null(unknown_id).to_numpy()
        token_ids = np.where(
            (token_ids >= 0) & (token_ids < len(token_bytes)), token_ids, unknown_id
        )
        data, offsets = to_byte_buffers(token_bytes.take(token_ids))
        bounds = offsets[lengths_to_offsets(list_lengths(id_lists))]
        text_starts = np.unique(bounds[bounds < len(data)])
        prefix_offsets = text_starts[
            has_dummy_prefix[
                token_ids[np.searchsorted(offsets, text_starts, "right") - 1]
            ]
        ]
        return from_byte_buffers(
            np.delete(data, prefix_offsets),
            bounds - np.searchsorted(prefix_offsets, bounds),
        )

    return decode_ids


def _assemble_documents(
    spell: Callable[[pa.ListArray], pa.Array], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for row in iter_rows(batches):
        for docs, ids, counts in DocumentChunk.unpack(row).spell(
            unpack_word_lists(row, "ids")
        ):
            id_lists = to_list_array(ids, counts)
            hashes = [
                xxhash.xxh64_intdigest(text, _SPARK_SEED)
                for text in spell(id_lists).to_pylist()
            ]
            round_trip = (
                np.array(hashes, np.uint64).view(np.int64)
                == docs["text_hash"].to_numpy()
            )
            yield pa.record_batch(
                {"doc_id": docs["doc_id"], "ids": id_lists, "round_trip": round_trip}
            )


def encode(
    docs: DataFrame, model: PieceModel, parcel_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Encode each row, returning `doc_id`, `ids`, `n_tokens` and `round_trip` (whether the ids decode to its text).

    Null and empty texts produce no ids. Duplicate rows and rows with a null id are encoded normally. Ties between
    paths go to the one with the longer last piece. Out-of-vocabulary characters fall back to their UTF-8 bytes;
    if the model has no byte pieces, consecutive out-of-vocabulary characters collapse into one unknown id.
    """
    text = F.replace("text", F.lit(SPACE_MARK), F.lit(" "))
    if model.adds_space:
        text = F.when(F.col("text") == "", "").otherwise(F.concat(F.lit(" "), text))
    texts = id_and_text(docs).select(
        "doc_id", F.xxhash64("text").alias("text_hash"), text.alias("text")
    )
    chunks = stored(
        pack_chunks(texts, make_word_splitter(model), parcel_bytes).drop("counts")
    )
    folder = f"{create_scratch_folder(docs.sparkSession)}/answers"
    with scratch_scope(docs.sparkSession):
        lexicon = _build_lexicon(chunks, model)
        for pass_index in range(LOOKUP_WAVES):
            chunk_subset = chunks.filter(
                F.pmod(F.hash("parcel"), F.lit(LOOKUP_WAVES)) == pass_index
            )
            lookups = write_table(join_lexicon(chunk_subset, lexicon), folder, "append")
    schema = "doc_id bigint, ids array<int>, round_trip boolean"
    encoded = attach_lookup_results(chunks, lookups).mapInArrow(
        partial(_assemble_documents, _make_decoder(model)), schema
    )
    if not model.byte_ids:

        def should_keep(token_id: Column, index: Column) -> Column:
            return (token_id != model.unknown_id) | ~F.get("ids", index - 1).eqNullSafe(
                token_id
            )

        encoded = encoded.withColumn("ids", F.filter("ids", should_keep))
    return encoded.select(
        "doc_id", "ids", F.size("ids").cast("bigint").alias("n_tokens"), "round_trip"
    )


def decode(ids: Column, model: PieceModel) -> Column:
    """Decode an array of token ids to text. Null input returns null.

    Control ids produce no text, null and out-of-range ids are treated as unknown, and invalid UTF-8 bytes become
    U+FFFD. As in SentencePiece, a U+2581 in the original text decodes to a space.
    """
    decode_block = _make_decoder(model)

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        blocks = chunk_ranges(list_lengths(id_lists) + 1, IDS_PER_BLOCK) or [(0, 0)]
        return pa.concat_arrays(
            [decode_block(id_lists[start:end]) for start, end in blocks]
        )

    return F.when(
        ids.isNotNull(),
        F.make_valid_utf8(F.arrow_udf(decode_batch, "binary")(ids).cast("string")),
    )
