"""A hidden Markov language model over words, trained and applied on Spark.

A hidden state picks one of a fixed number of word groups (words grouped by their hash); the
group then picks the word by its count in the corpus. States and groups have a fixed size, so
every task can hold them. Word counts grow with the corpus, so they stay distributed: texts are
coded in blocks, each with its own list of words, and only those words' counts come to a block.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perilstack.llm.shingles import WordHasher
from perilstack.llm.staging import stage

GROUP_BITS = 15
GROUPS = 1 << GROUP_BITS
END = np.array([0x5851F42D4C957F2D], dtype=np.uint64)  # the token after a text's last word
BLOCK_TOKENS = 3_000_000
PART_TOKENS = 2_000_000  # tokens that one task trains on at a time, unless one text is longer

CODED = "block long, doc_id long, held_out boolean, codes binary, words binary, counts binary"
LISTED = "block long, place int, word long, n long"


def groups_of(words: np.ndarray) -> np.ndarray:
    return (words >> np.uint64(64 - GROUP_BITS)).astype(np.int32)


def places_in_group(groups: np.ndarray) -> np.ndarray:
    """How many earlier entries of a sorted list have the same group."""
    return (np.arange(len(groups)) - np.searchsorted(groups, groups)).astype(np.int32)


def pack_codes(codes: np.ndarray) -> bytes:
    """32-bit numbers by place of their bytes: the high bytes are mostly 0 and compress away."""
    return codes.astype("<i4").view(np.uint8).reshape(-1, 4).T.tobytes()


def unpack_codes(packed: bytes) -> np.ndarray:
    return np.frombuffer(packed, dtype=np.uint8).reshape(4, -1).T.copy().view("<i4").ravel()


def _code(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each text as codes, then one row with its block's sorted list of words.

    A code is a word's group and, in the bits above, its place in that group in the block's list.
    """
    hasher = WordHasher()
    block, held = TaskContext.get().partitionId() << 32, []

    def close() -> pd.DataFrame:
        sizes = np.array([len(x[2]) for x in held])
        words, at = np.unique(np.concatenate([x[2] for x in held]), return_inverse=True)
        learned = np.repeat([not x[1] for x in held], sizes)
        counts = np.bincount(at[learned], minlength=len(words))
        groups = groups_of(words)
        codes = (places_in_group(groups) << GROUP_BITS | groups)[at]
        rows = [
            (block, doc_id, out, pack_codes(code), None, None)
            for (doc_id, out, _), code in zip(held, np.split(codes, np.cumsum(sizes)[:-1]))
        ]
        rows.append((block, None, None, None, words.tobytes(), counts.astype(np.int64).tobytes()))
        return pd.DataFrame(rows, columns=["block", "doc_id", "held_out", "codes", "words", "counts"]).astype({"doc_id": "Int64"})

    tokens = 0
    for batch in batches:
        for doc_id, text, out in zip(batch["doc_id"], batch["text"], batch["held_out"]):
            own = np.concatenate((hasher.words(text), END))
            held.append((doc_id, bool(out), own))
            tokens += len(own)
            if tokens >= BLOCK_TOKENS:
                yield close()
                block, held, tokens = block + 1, [], 0
    if held:
        yield close()


def _list_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for block, words, counts in zip(batch["block"], batch["words"], batch["counts"]):
            word = np.frombuffer(words, dtype=np.uint64)
            yield pd.DataFrame({
                "block": block, "place": places_in_group(groups_of(word)), "word": word.view(np.int64),
                "n": np.frombuffer(counts, dtype=np.int64),
            })


@dataclass
class Parameters:
    """Chances of the first state, of the next state, and of each word group in a state."""

    first: np.ndarray
    moves: np.ndarray
    emits: np.ndarray  # groups x states

    @classmethod
    def start(cls, states: int, shares: np.ndarray) -> Parameters:
        """States that tend to stay, each with the corpus's group shares, unevenly shaken."""
        noise = np.random.default_rng(7).gamma(2.0, size=(GROUPS, states))
        emits = shares[:, None] * noise
        moves = np.full((states, states), 0.05 / max(1, states - 1))
        np.fill_diagonal(moves, 0.95 if states > 1 else 1.0)
        return cls(np.full(states, 1 / states), moves, emits / emits.sum(axis=0))

    @classmethod
    def from_counts(cls, first: np.ndarray, moves: np.ndarray, emits: np.ndarray, shares: np.ndarray) -> Parameters:
        """Expected counts to chances; half of each count goes back to the corpus's shares."""
        kept = np.maximum(emits - 0.5, 0)
        emits = kept + (emits.sum(axis=0) - kept.sum(axis=0) + 1) * shares[:, None]
        moves = moves + 0.1
        first = first + 0.1
        return cls(first / first.sum(), moves / moves.sum(axis=1, keepdims=True), emits / emits.sum(axis=0))


def log10_likelihoods(sequences: list[np.ndarray], p: Parameters) -> np.ndarray:
    """Exact log10 likelihood of each sequence of groups by the scaled forward recursion.

    All sequences advance together, longest first, so each step works on those still going.
    """
    order = np.argsort([-len(s) for s in sequences], kind="stable")
    sizes = np.array([len(sequences[i]) for i in order])
    flat = np.concatenate([sequences[i] for i in order])
    starts = np.cumsum(sizes) - sizes
    total, ahead = np.zeros(len(order)), np.tile(p.first, (len(order), 1))
    live = np.searchsorted(-sizes, -np.arange(sizes.max(initial=0)), side="left")
    for t, n in enumerate(live):
        ahead = ahead[:n] * p.emits[flat[starts[:n] + t]]
        scale = ahead.sum(axis=1)
        total[:n] += np.log10(scale)
        ahead = (ahead / scale[:, None]) @ p.moves
    out = np.empty(len(order))
    out[order] = total
    return out


def expected_counts(sequences: list[np.ndarray], p: Parameters) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Baum-Welch counts of first states, moves and emitted groups over whole sequences.

    All sequences advance together, longest first. Tokens lie in the order of their step, so those
    of one step are next to each other. Single precision is enough for the chances of a token;
    counts are summed in double precision.
    """
    states = len(p.first)
    first, moves, emits = np.zeros(states), np.zeros((states, states)), np.zeros((states, GROUPS))
    sequences = sorted(sequences, key=len, reverse=True)
    parts = np.cumsum([len(s) for s in sequences]) // PART_TOKENS
    for part in np.split(np.arange(len(sequences)), np.flatnonzero(np.diff(parts)) + 1):
        if len(part):
            for total, more in zip((first, moves, emits), _counts_of_part([sequences[i] for i in part], p)):
                total += more
    return first, moves, emits.T


def _counts_of_part(part: list[np.ndarray], p: Parameters) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    states = len(p.first)
    sizes = np.array([len(s) for s in part])
    live = np.searchsorted(-sizes, -np.arange(sizes[0]), side="left")
    ends = np.cumsum(live)
    steps = [slice(end - n, end) for end, n in zip(ends.tolist(), live.tolist())]
    step = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    seen = np.empty(len(step), dtype=np.int32)
    seen[(ends - live)[step] + np.repeat(np.arange(len(part)), sizes)] = np.concatenate(part)

    # A factor common to all states cancels out, so chances are taken relative to each group's mean.
    relative = (p.emits / p.emits.mean(axis=1, keepdims=True)).astype(np.float32)
    move, one = p.moves.astype(np.float32), np.ones((states, states), dtype=np.float32)  # x @ one: row sums
    back_move = np.ascontiguousarray(move.T)
    shown = relative[seen]
    ahead = np.empty_like(shown)
    now = np.tile(p.first.astype(np.float32), (len(part), 1))
    for at, n in zip(steps, live.tolist()):
        now = now[:n] * shown[at]
        now /= now @ one
        ahead[at] = now
        now = now @ move
    back = np.ones((len(part), states), dtype=np.float32)
    for at, n in zip(reversed(steps), reversed(live.tolist())):
        later = shown[at]
        later *= back[:n]  # from here on: the chance of this token and all after it
        later /= later @ one
        np.matmul(later, back_move, out=back[:n])

    chance = p.first * shown[steps[0]]
    chance /= chance.sum(axis=1, keepdims=True)
    first, moves, emits = chance.sum(axis=0), np.zeros((states, states)), np.zeros((states, GROUPS))
    for k in range(states):
        emits[k] += np.bincount(seen[steps[0]], weights=chance[:, k], minlength=GROUPS)
    before = np.arange(live[0], len(seen)) - np.repeat(live[:-1], live[1:])
    for at in range(0, len(before), 1 << 17):
        earlier = ahead[before[at : at + (1 << 17)]]
        own = slice(live[0] + at, live[0] + at + len(earlier))
        chance = (earlier @ move) * shown[own]
        total = chance @ one
        chance /= total
        moves += p.moves * ((earlier / total).T @ shown[own])
        for k, weights in enumerate(np.ascontiguousarray(chance.T)):
            emits[k] += np.bincount(seen[own], weights=weights, minlength=GROUPS)
    return first, moves, emits


def _baum_welch_step(coded: DataFrame, p: Parameters, shares: np.ndarray) -> Parameters:
    """One round over all training texts, whole: counts of each task are summed by Spark.

    A task's counts have a fixed size, so there is one task for each core, however many texts.
    """
    states = len(p.first)
    names = [f"s{k}" for k in range(states)]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first, moves, emits = np.zeros(states), np.zeros((states, states)), np.zeros((GROUPS, states))
        for batch in batches:
            sequences = [unpack_codes(codes) & GROUPS - 1 for codes in batch["codes"]]
            for total, more in zip((first, moves, emits), expected_counts(sequences, p)):
                total += more
        everything = np.vstack((emits, moves, first))
        used = np.flatnonzero(everything.any(axis=1))
        yield pd.DataFrame(everything[used], columns=names).assign(place=used)

    summed = (
        coded.select("codes").coalesce(coded.sparkSession.sparkContext.defaultParallelism).mapInPandas(run, ", ".join(f"{n} double" for n in names) + ", place long")
        .groupBy("place").agg(*[F.sum(n).alias(n) for n in names]).toPandas()  # one row per group and state
    )
    table = np.zeros((GROUPS + states + 1, states))
    table[summed["place"].to_numpy(dtype=np.int64)] = summed[names].to_numpy()
    return Parameters.from_counts(table[-1], table[GROUPS:-1], table[:GROUPS], shares)


def score_documents(
    docs: DataFrame, held_out: str, states: int = 8, rounds: int = 14, doc_id: str = "doc_id", text: str = "text",
) -> DataFrame:
    """Train on all texts where the boolean column ``held_out`` is false; score every text.

    Each of the ``rounds`` Baum-Welch rounds runs over all training texts, whole. Returns ``doc_id, held_out, n_tokens, n_known`` (tokens seen in training), ``train_tokens, base_score`` (log10
    likelihood by add-one word counts alone) and ``score`` (log10 likelihood by the model),
    one row per input row. A null or empty text is a single end token. Without training texts
    every token is unknown.
    """
    rows = docs.select(
        F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"),
        F.coalesce(F.col(held_out), F.lit(False)).alias("held_out"),
    )
    coded = stage(rows.mapInPandas(_code, CODED), "coded")
    texts, lists = coded.where("codes is not null"), coded.where("words is not null")
    listed = lists.select("block", "words", "counts").mapInPandas(_list_words, LISTED)
    vocabulary = stage(listed.groupBy("word").agg(F.sum("n").alias("n")), "vocabulary")

    group = F.shiftrightunsigned("word", 64 - GROUP_BITS)
    sizes = vocabulary.groupBy(group.cast("int").alias("place")).agg(
        F.sum("n").alias("n"), F.count_if(F.col("n") > 0).alias("kinds")
    ).toPandas()  # at most GROUPS rows
    in_group, kinds = np.zeros(GROUPS), np.zeros(GROUPS)
    in_group[sizes["place"]], kinds[sizes["place"]] = sizes["n"], sizes["kinds"]
    total, distinct = int(in_group.sum()), int(kinds.sum())
    shares = (in_group + 0.01) / (in_group + 0.01).sum()

    learned = texts.where("not held_out")
    p = Parameters.start(states, shares)
    for _ in range(rounds if total else 0):
        p = _baum_welch_step(learned, p, shares)

    def score(own: pd.DataFrame, words: pd.DataFrame) -> pd.DataFrame:
        code = words["code"].to_numpy()
        order = np.lexsort((code >> GROUP_BITS, code & GROUPS - 1))  # as in the block's list
        group, n = code[order] & GROUPS - 1, words["n"].to_numpy()[order]
        starts = np.searchsorted(group, np.arange(GROUPS))
        base = np.log10((n + 1) / (total + distinct + 1))
        inside = np.log10((n + 1) / (in_group[group] + kinds[group] + 1))
        codes = [starts[c & GROUPS - 1] + (c >> GROUP_BITS) for c in map(unpack_codes, own["codes"])]
        return pd.DataFrame({
            "doc_id": own["doc_id"], "held_out": own["held_out"].astype(bool), "n_tokens": [len(c) for c in codes],
            "n_known": [int((n[c] > 0).sum()) for c in codes], "train_tokens": total,
            "base_score": [base[c].sum() for c in codes],
            "score": log10_likelihoods([group[c] for c in codes], p) + [inside[c].sum() for c in codes],
        })

    code = F.shiftleft("place", GROUP_BITS).bitwiseOR(group.cast("int"))
    counts = listed.select("block", "place", "word").join(vocabulary, "word").select("block", code.alias("code"), "n")
    return texts.select("block", "doc_id", "held_out", "codes").groupBy("block").cogroup(counts.groupBy("block")).applyInPandas(
        score, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    )
