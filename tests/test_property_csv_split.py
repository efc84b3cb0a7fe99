"""The regex CSV splitter against a character-by-character parser, on random lines."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from perilstack.sources.landing import split_csv


def parse(line):
    """Fields of a line (None for null), or None when the quoting is malformed."""
    fields, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            j, buf = i + 1, []
            while True:
                if j >= n:
                    return None
                if line[j] == '"':
                    if j + 1 < n and line[j + 1] == '"':
                        buf.append('"')
                        j += 2
                        continue
                    j += 1
                    break
                buf.append(line[j])
                j += 1
            text = "".join(buf)
            fields.append(None if text == "" else text)
            if j == n:
                return fields
            if line[j] != ",":
                return None
            i = j + 1
        else:
            j = line.find(",", i)
            text = line[i:] if j == -1 else line[i:j]
            fields.append(None if text in ("", "NULL") else text)
            if j == -1:
                return fields
            i = j + 1


PIECES = st.sampled_from(["a", "1", " ", "NULL", "-", ".", ",", '"', '""', "é"])
RAW = st.lists(PIECES, max_size=4).map("".join)


def quoted(text):
    return '"' + text.replace('"', '""') + '"'


FIELD = st.one_of(RAW, RAW.map(quoted))
LINES = st.lists(FIELD, min_size=1, max_size=5).map(",".join)


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(lines=st.lists(LINES, min_size=50, max_size=200))
def test_split_matches_character_parser(spark, lines):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "i int, line string")
    got = {r["i"]: r["f"] for r in df.select("i", split_csv(F.col("line")).alias("f")).collect()}
    for i, s in enumerate(lines):
        assert got[i] == parse(s), s
