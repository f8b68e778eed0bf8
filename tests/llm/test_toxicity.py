import math
import zlib
from random import Random

import pytest

from civicstats.llm import jobs, toxicity
from civicstats.llm.toxicity import drop_toxic, score_toxicity, train_toxicity
from civicstats.llm.words import WordTokenizer
from tests.llm.samples import documents, generate_prose, with_clashing_columns
from tests.support import read_rows, collect_dicts, collect_tuples

# These insults are made up for the test.
INSULTS = ["grobble", "snarf", "blörk", "fnord", "zilch", "dreck"]


def generate_text(seed, is_toxic):
    random = Random(seed)
    words = generate_prose(seed, random.randint(20, 300)).split()
    for _ in range(2 + len(words) // 50 if is_toxic else 0):
        words.insert(random.randrange(len(words)), random.choice(INSULTS))
    return " ".join(words)


def labels(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    """Train a model with null and conflicting labels. A third of the rows are near-duplicates of one toxic text."""
    rows = [
        (seed, generate_text(seed, seed % 6 == 0), int(seed % 6 == 0))
        for seed in range(400)
    ]
    rows += [(1000 + i, f"{generate_text(6, True)} {i}", 1) for i in range(200)]
    rows += [(None, "kato", 1), (2000, None, 0), (2001, "", None), (*rows[0][:2], 0)]
    docs_df = with_clashing_columns(documents(spark, [row[:2] for row in rows]))
    return train_toxicity(
        docs_df, labels(spark, [row[::2] for row in rows]), max_examples=300
    )


def test_classifies_unseen_texts(spark, model):
    docs_df = documents(
        spark,
        [(seed, generate_text(seed, seed % 2).upper()) for seed in range(5000, 5200)],
    )
    scores = collect_tuples(score_toxicity(docs_df, model), "doc_id", "score")
    assert sum((score >= 0.5) == doc_id % 2 for doc_id, score in scores) >= 196


def test_scores_match_per_window_compression_reference(spark, model):
    texts = [generate_text(seed, seed % 2) for seed in range(6000, 6020)]
    words = WordTokenizer().split(texts)
    compressors = toxicity._DictionaryCompressors(model.toxic, model.ordinary)
    expected = []
    for start, end in zip(words.bounds, words.bounds[1:]):
        windows = [
            words.codes[offset : min(offset + 16, end)].tobytes().ljust(8 * 19, b"\0")
            for offset in range(start, end, 16)
        ]
        gains = [
            len(compressors.ordinary.compress(window))
            - len(compressors.toxic.compress(window))
            for window in windows
        ]
        log_gain = math.log1p(
            sum(gain for gain in gains if gain >= model.min_gain) / model.min_gain
        )
        expected.append(
            1
            / (
                1
                + math.exp(
                    -math.sumprod(model.weights, (1, log_gain, math.log(len(windows))))
                )
            )
        )
    scores = collect_tuples(
        score_toxicity(documents(spark, enumerate(texts)), model), "doc_id", "score"
    )
    assert [score for _, score in scores] == pytest.approx(expected)


def test_scores_and_filters_edge_case_rows(spark, model):
    toxic_text = generate_text(7000, True)
    long_text = generate_prose(1, 100_000)
    clean_rows = [(1, None), (2, ""), (3, "?!"), (4, "kato"), (5, long_text)]
    toxic_rows = [
        (None, toxic_text),
        (4, toxic_text),
        (4, toxic_text),
        (6, f"{long_text} {' '.join(INSULTS * 20)}"),
    ]
    docs_df = with_clashing_columns(documents(spark, clean_rows + toxic_rows))
    scores = collect_tuples(score_toxicity(docs_df, model), "text", "score")
    assert len(scores) == 9 and all(0 < score <= 1 for _, score in scores)
    assert len({score for text, score in scores if text == toxic_text}) == 1
    filtered_df = drop_toxic(docs_df, model)
    assert (
        filtered_df.columns == docs_df.columns
        and collect_tuples(filtered_df, "doc_id", "text") == clean_rows
    )


@pytest.mark.parametrize("rows", [[], [(1, 0)]])
def test_drops_nothing_when_trained_without_toxic_examples(spark, rows):
    docs_df = documents(
        spark, [(1, generate_text(1, False)), (2, generate_text(2, True))]
    )
    model = train_toxicity(docs_df, labels(spark, rows))
    assert (
        drop_toxic(docs_df, model).count() == 2
        and collect_tuples(score_toxicity(docs_df.limit(0), model)) == []
    )


def test_held_out_accuracy_on_sample(spark, sample_dir):
    rows = collect_dicts(jobs.toxicity_scores(spark, sample_dir))
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0)
        for row in rows
    )
    true_labels = {
        row["doc_id"]: row["toxic"] for row in read_rows(sample_dir, "labels")
    }
    pairs = [
        (row["predicted"], true_labels[row["doc_id"]])
        for row in rows
        if row["held_out"] and row["doc_id"] in true_labels
    ]
    assert sum(predicted == label for predicted, label in pairs) / len(pairs) > 0.92
    assert pairs.count((1, 1)) > pairs.count((0, 1))


def test_held_out_labels_do_not_leak_into_scores(spark, sample_dir, tmp_path):
    flip_label_expr = "if(crc32(string(doc_id)) % 5 = 0, 1 - toxic, toxic) AS toxic"
    jobs.read_corpus_table(spark, sample_dir).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    labels_df = jobs.read_corpus_table(spark, sample_dir, "labels")
    labels_df.selectExpr("doc_id", flip_label_expr).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert collect_tuples(jobs.toxicity_scores(spark, str(tmp_path))) == collect_tuples(
        jobs.toxicity_scores(spark, sample_dir)
    )
