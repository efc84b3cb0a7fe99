"""Token counts of a byte-fallback BPE vocabulary by a compiled finite-state transducer.

The vocabulary is compiled, as texts need it, into a deterministic transducer over
characters. A state holds what the tokens so far leave undecided; each transition carries
the number of tokens it settles. A text is cut into chunks, and each chunk is reduced to a
small state map: the text before its first sure token boundary, the tokens after it, and
the text after its last. Maps compose in order, so chunks can be counted anywhere.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"  # how the vocabulary writes a space
CHUNK_CHARS = 32_768


class State(dict):
    """Character -> (next state, tokens settled), filled on first use.

    ``live`` lists the places where the token now being read may begin: its text so far, the
    token before it, and how many tokens lie before it.
    """

    def __init__(self, compiler: Compiler, live: tuple) -> None:
        self.compiler, self.live = compiler, live
        self.rest = next(n for text, _, n in live if not text)  # tokens still owed if the text ends here

    def __missing__(self, char: str) -> tuple[State, int]:
        self[char] = step = self.compiler.step(self.live, char)
        return step


class Compiler:
    """Turns pieces ranked by merge priority into transducer states."""

    def __init__(self, ranks: dict[str, int]) -> None:
        self.ranks = ranks
        self.beginnings = {p[:i] for p in ranks for i in range(1, len(p))}
        self.states: dict[tuple, State] = {}
        self.apart: dict[tuple[str, str], bool] = {}
        self.start = self.state((("", "", 0),))

    def state(self, live: tuple) -> State:
        if live not in self.states:
            self.states[live] = State(self, live)
        return self.states[live]

    def stay_apart(self, left: str, right: str) -> bool:
        """Whether merging the two tokens' joint text gives back just these two tokens."""
        if not left:
            return True
        key = (left, right)
        if key not in self.apart:
            parts = list(left + right)
            while True:
                ranked = [(self.ranks[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.ranks]
                if not ranked:
                    break
                i = min(ranked)[1]
                parts[i : i + 2] = [parts[i] + parts[i + 1]]
            self.apart[key] = parts == [left, right]
        return self.apart[key]

    def step(self, live: tuple, char: str) -> tuple[State, int]:
        if char not in self.ranks:  # written as its bytes, which never merge
            before = next(n for text, _, n in live if not text)
            return self.start, before + len(char.encode("utf-8", "replace"))
        going, ended = [], None
        for text, last, n in live:
            text += char
            if text in self.beginnings:
                going.append((text, last, n))
            if ended is None and text in self.ranks and self.stay_apart(last, text):
                ended = ("", text, n + 1)
        going.append(ended)
        settled = min(n for _, _, n in going)
        return self.state(tuple((text, last, n - settled) for text, last, n in going)), settled


class TokenCounter(dict):
    """Stretch of text between sure boundaries -> its number of tokens."""

    remembered, states = 200_000, 200_000

    def __init__(self, model_file: str) -> None:
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        plain = [
            (-model.get_score(i), i) for i in range(model.get_piece_size())
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))
        ]
        self.ranks = {model.id_to_piece(i): rank for rank, (_, i) in enumerate(sorted(plain))}
        if any(SPACE in p.lstrip(SPACE) or "\n" in p for p in self.ranks):
            raise ValueError("this vocabulary has tokens that run on over a space or a line break")
        self.compiler = Compiler(self.ranks)
        self.stretches = re.compile(r" *[^ \n]+| +|\n").findall

    def __missing__(self, stretch: str) -> int:
        if len(self) >= self.remembered:
            self.clear()
        if len(self.compiler.states) >= self.states:
            self.compiler = Compiler(self.ranks)
        state, total = self.compiler.start, 0
        for char in stretch.replace(" ", SPACE):
            state, settled = state[char]
            total += settled
        self[stretch] = total = total + state.rest
        return total

    def count(self, text: str) -> int:
        return sum(map(self.__getitem__, self.stretches(text)))

    def state_map(self, chunk: str | None) -> tuple[str, int, str | None]:
        """Text before the first boundary, tokens between, text after the last (None: no boundary)."""
        found = self.stretches((chunk or "").replace(SPACE, " "))
        if len(found) < 2:
            return "".join(found), 0, None
        return found[0], sum(map(self.__getitem__, found[1:-1])), found[-1]


MAPS = "row long, doc_id long, chunk int, n_bytes long, head string, tokens long, tail string"


def count_tokens(
    docs: DataFrame, model_file: str, doc_id: str = "doc_id", text: str = "text", limit: int = 4096
) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` of every whole text, one row per input row.

    Counts equal those of the vocabulary's own library without begin, end or added tokens;
    strings that look like special tokens are plain text. Null and empty texts have none.
    ``model_file`` must be readable on every executor.
    """

    def maps(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counter = TokenCounter(model_file)
        for batch in batches:
            found = [counter.state_map(chunk) for chunk in batch.pop("text")]
            batch["head"], batch["tokens"], batch["tail"] = zip(*found) if found else ((), (), ())
            yield batch

    def compose(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counter = TokenCounter(model_file)
        now, done = None, []
        for batch in batches:
            for row, key, _, size, head, tokens, tail in batch.itertuples(index=False):
                if now is None or row != now[0]:
                    if now:
                        done.append((now[1], now[2], now[3] + counter.count(now[4])))
                    now = [row, key, 0, 0, " " if size else ""]  # the library puts a space before any text
                now[2] += size
                if pd.isna(tail):
                    now[4] += head
                else:
                    now[3] += counter.count(now[4] + head) + tokens
                    now[4] = tail
            if done:
                yield pd.DataFrame(done, columns=["doc_id", "n_bytes", "n_tokens"])
                done = []
        if now:
            yield pd.DataFrame([(now[1], now[2], now[3] + counter.count(now[4]))], columns=["doc_id", "n_bytes", "n_tokens"])

    chunks = F.regexp_extract_all(F.coalesce(F.col(text).cast("string"), F.lit("")), F.lit(f"(?s).{{1,{CHUNK_CHARS}}}"), F.lit(0))
    dealt = (
        docs.select(F.monotonically_increasing_id().alias("row"), F.col(doc_id).cast("long").alias("doc_id"), chunks.alias("chunks"))
        .select("row", "doc_id", F.posexplode_outer("chunks").alias("chunk", "text"))
        .select("row", "doc_id", F.coalesce("chunk", F.lit(0)).alias("chunk"),
                F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "text")
    )
    composed = (
        dealt.mapInPandas(maps, MAPS).repartition("row").sortWithinPartitions("row", "chunk")
        .mapInPandas(compose, "doc_id long, n_bytes long, n_tokens long")
    )
    return composed.withColumn("over_limit", F.col("n_tokens") > limit)
