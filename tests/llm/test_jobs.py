"""Test the corpus CLI commands end to end, from argument parsing to output tables."""

from collections import Counter
from itertools import count

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from footfall.cli import build_parser, run_command
from footfall.llm.jobs import COMMANDS
from footfall.llm.tokens import load_default_tokenizer
from tests.llm.corpus import CONFLICTING_COLUMNS, generate_prose, replace_random_words

TEXTS = [generate_prose(seed, 200) for seed in range(8)]


@pytest.fixture
def new_path(tmp_path):
    counter = count()
    return lambda: str(tmp_path / str(next(counter)))


@pytest.fixture
def stored(documents, new_path):
    """Write texts as documents, alternating between sources s0 and s1, and return the path."""

    def write_documents(texts, first_id=0):
        rows = [(n, text, f"s{n % 2}") for n, text in enumerate(texts, first_id)]
        documents(rows).write.parquet(path := new_path())
        return path

    return write_documents


@pytest.fixture
def run(spark, new_path):
    """Run a command and return its output path."""

    def run_cli(*argv):
        run_command(
            build_parser(COMMANDS), [*map(str, argv), output_path := new_path()]
        )
        return output_path

    return run_cli


def column(path: str, name: str = "doc_id") -> list:
    return pq.read_table(path).sort_by("doc_id")[name].to_pylist()


def test_scan_commands_detect_secrets_and_licenses(run, stored):
    # The password is a dummy test value.
    docs = stored(["password=abcdef", "MIT License", None])
    spans = column(run("scan-secrets", docs), "spans")
    assert spans == [[{"kind": "assign", "start": 0, "end": 15}], [], []]
    assert column(run("scan-licenses", docs), "labels") == [[], ["mit"], []]


def test_filter_commands_can_be_chained(run, stored):
    docs = stored(
        [
            *TEXTS[:2],
            TEXTS[0],
            replace_random_words(TEXTS[1], 0, 1),
            generate_prose(9, 60),
            None,
        ]
    )
    filtered = run("filter-quality", "--min-words=100", docs)
    exact_deduped = run("drop-exact-copies", filtered)
    near_deduped = run("drop-near-copies", exact_deduped)
    assert [*map(column, (filtered, exact_deduped, near_deduped))] == [
        [0, 1, 2, 3],
        [0, 1, 3],
        [0, 1],
    ]
    assert pq.read_table(near_deduped).column_names == [
        "doc_id",
        "text",
        "source",
        *CONFLICTING_COLUMNS,
    ]


def test_new_batch_is_deduplicated_against_archive(run, stored):
    archive = stored(TEXTS[:2])
    batch = stored([f"{TEXTS[1]} ", TEXTS[2], TEXTS[2]], first_id=10)
    history_args = f"--archive={archive}", f"--index={run('index-archive', archive)}"
    assert column(run("drop-exact-copies", *history_args, batch)) == [11]
    with pytest.raises(ValueError, match="both"):
        run("drop-exact-copies", history_args[0], batch)


@pytest.mark.parametrize(
    ("command", "option", "left"),
    [
        ("cut-repeated-lines", "--max-edits=1", ["one\nthe very same line", "two"]),
        ("cut-repeated-words", "--window=4", ["one\n", "two\n"]),
        ("cut-repeated-bytes", "--length=16", ["one", "two"]),
    ],
)
def test_cut_commands_remove_repeated_text(run, stored, command, option, left):
    docs = stored(["one\nthe very same line", "two\nthe very same line"])
    assert column(run(command, option, docs), "text") == left


def test_mix_applies_weights_from_file(run, stored, tmp_path):
    weights_path = tmp_path / "weights.json"
    weights_path.write_text(
        '{"source": "s0", "weight": 3}\n{"source": "s1", "weight": 1}'
    )
    assert Counter(column(run("mix", stored(TEXTS), weights_path), "source")) == {
        "s0": 6,
        "s1": 2,
    }


def test_packed_sequences_decode_to_original_texts(run, stored):
    texts = [generate_prose(seed, 8) for seed in range(12)]
    tokenizer_path = load_default_tokenizer()
    packed = run("pack", "--capacity=100", "--end-id=50256", stored(texts))
    sequences = [
        np.frombuffer(ids, "<u4") for ids in pq.read_table(packed)["ids"].to_pylist()
    ]
    assert len(sequences) < len(texts) and max(map(len, sequences)) <= 100
    ids = np.concatenate(sequences).tolist()
    decoded = Tokenizer.from_file(tokenizer_path).decode(ids, skip_special_tokens=False)
    assert sorted(decoded.split("<|endoftext|>")) == ["", *sorted(texts)]


def test_rejects_existing_output_path(spark, stored):
    docs = stored(TEXTS[:1])
    with pytest.raises(SystemExit):
        run_command(build_parser(COMMANDS), ["scan-licenses", docs, docs])
    assert column(docs, "text") == TEXTS[:1]


def test_contaminated_documents_are_dropped(run, stored, table, new_path):
    table([(1, TEXTS[1][100:300])], "item_id int, text string").write.parquet(
        benchmark_path := new_path()
    )
    assert column(run("drop-contaminated", stored(TEXTS[:3]), benchmark_path)) == [0, 2]


def test_list_spellings_maps_variants_to_canonical_form(run, stored):
    output_path = run(
        "list-spellings", "--ratio", 2, stored(["Separate separate seperate"] * 2)
    )
    forms = (
        pq.read_table(output_path).sort_by("word").select(["word", "form"]).to_pydict()
    )
    assert forms == {"word": ["separate", "seperate"], "form": [None, "separate"]}


def test_chats_are_repaired(run, table, new_path):
    # The turns are synthetic test data.
    rows = [(1, 3, "user", "Ready?"), (1, 7, "user", "Yes.")]
    table(rows, "conv_id int, turn int, role string, text string").write.parquet(
        path := new_path()
    )
    repaired = pq.read_table(run("repair-chats", path)).sort_by("turn").to_pydict()
    assert (repaired["turn"], repaired["role"]) == ([0, 1], ["user", "assistant"])
