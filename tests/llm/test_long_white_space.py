import os

import pytest

from paxflow.llm.byte_bpe import Codec, decoded, encoded, vocabulary


@pytest.fixture(scope="module")
def ranks():
    return vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


@pytest.mark.parametrize("run", [" " * 10_000, " " * 12_345 + "\n", "\n " * 6000, "　" * 11_000, "\t" * 9999])
def test_long_runs_are_encoded_as_the_pattern_would(ranks, run):
    codec = Codec(ranks)
    for text in (run, run + "word", "a" + run, f"one {run} two{run}!", f"{run}x{run}"):
        assert codec.encode(text).tolist() == codec.encoding.encode_ordinary(text)


def test_endless_white_space_and_words_come_back(spark, ranks):
    texts = [" " * 2_000_000, "a" + "\n" * 1_500_000 + "b", "x" * 300_000, "", None]
    rows = encoded(spark.createDataFrame([(t,) for t in texts], "text string"), ranks)
    back = {(r.doc.text, bytes(r.back).decode()) for r in rows.select("doc", decoded(rows["ids"], ranks).alias("back")).collect()}
    assert back == {(t, t or "") for t in texts}
