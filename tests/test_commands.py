"""End-to-end tests of the CLI commands, from input text files to output files, on synthetic data."""

import json
from itertools import combinations

import pytest

from footfall.cli import COMMANDS, build_parser, main
from tests.support import assert_rows_equal, get_data_folder, read_output_lines

REVIEWS = [
    {
        "review_id": "1",
        "user_id": "u",
        "business_id": "a",
        "stars": 5,
        "useful": 2,
        "text": "é😀",
    },
    {"review_id": "2", "user_id": "u", "business_id": "b", "stars": 2.5, "useful": 0},
    {"review_id": "3", "user_id": "v ", "business_id": "a", "stars": 4},
]
BUSINESSES = [{"business_id": "a", "state": "AA"}, {"business_id": "b", "state": "bb"}]


@pytest.fixture
def run(spark):
    def run_command(*argv):
        args = vars(build_parser().parse_args([str(arg) for arg in argv]))
        return args.pop("job")(spark, **args)

    return run_command


@pytest.fixture
def text_file(tmp_path):
    def write_file(name, lines):
        serialized = (
            line if isinstance(line, str) else json.dumps(line) for line in lines
        )
        (tmp_path / name).write_text("\n".join(serialized))
        return tmp_path / name

    return write_file


@pytest.fixture
def out(tmp_path):
    return tmp_path / "out"


def read_json_lines(folder):
    return [json.loads(line) for line in read_output_lines(folder)]


@pytest.mark.parametrize("job", COMMANDS, ids=lambda job: job.__name__)
def test_every_command_prints_help(job, capsys):
    with pytest.raises(SystemExit) as exc_info:
        build_parser().parse_args([job.__name__.replace("_", "-"), "--help"])
    assert (
        exc_info.value.code == 0 and "positional arguments" in capsys.readouterr().out
    )


def test_review_report(run, text_file, out):
    run("explore-reviews", text_file("reviews.json", REVIEWS), out)
    (report,) = read_json_lines(out)
    assert report == {
        "n_review_useful": 1,
        "n_review_5_star": 1,
        "n_characters": 2,
        "n_user": 2,
        "top20_user": [
            {"user_id": "u", "n_reviews": 2},
            {"user_id": "v ", "n_reviews": 1},
        ],
        "n_business": 2,
        "top20_business": [
            {"business_id": "a", "n_reviews": 2},
            {"business_id": "b", "n_reviews": 1},
        ],
    }


def test_state_ranking(run, text_file, out, capsys):
    run(
        "rank-states",
        text_file("reviews", REVIEWS),
        text_file("businesses", BUSINESSES),
        out,
    )
    assert read_output_lines(out) == ["state,stars", "AA,4.5", "bb,2.5"]
    assert "AA" in capsys.readouterr().out


def test_ingest_accepts_valid_records_and_quarantines_malformed_lines(
    spark, run, text_file, out
):
    run("ingest-reviews", text_file("delivery", [REVIEWS[0], "{cut off"]), out)
    accepted_df = spark.read.parquet(f"{out}/outcome=accepted")
    assert_rows_equal(accepted_df.select("text", "stars"), [("é😀", 5.0)])
    quarantined_df = spark.read.parquet(f"{out}/outcome=quarantined")
    assert_rows_equal(
        quarantined_df.select("line_id", "line", "status"),
        [(1, "{cut off", "malformed")],
    )


def test_new_export_supersedes_previous_export(
    spark, run, text_file, out, tmp_path, capsys
):
    businesses_path = text_file("businesses", BUSINESSES)
    run("export-state-pairs", text_file("all", REVIEWS), businesses_path, out)
    exported_df = run(
        "export-state-pairs", text_file("last", REVIEWS[2:]), businesses_path, out
    )
    folder = f"{out}/pairs"
    assert_rows_equal(spark.read.csv(folder, header=True), [("v ", "a", "AA")])
    assert_rows_equal(exported_df, [("AA", "v ", "a")])
    assert read_output_lines(f"{folder}/state=AA") == ["user_id,business_id", "v ,a"]
    for index, subpath in enumerate(["pairs", "pairs/state=AA"]):
        itemsets_df = run(
            "mine-baskets", 2, 1, out / subpath, tmp_path / str(index), "--chunks", 1
        )
        assert_rows_equal(itemsets_df.select("items", "support"), [(["v "], 1)])
    run("list-superseded", out)
    (superseded,) = capsys.readouterr().out.splitlines()
    assert superseded != folder and "u,b" in read_output_lines(f"{superseded}/state=BB")


def test_similarity_job_reads_exported_ratings(run, text_file, out, tmp_path):
    run("export-latest-ratings", text_file("reviews", REVIEWS), tmp_path / "ratings")
    run(
        "find-similar-businesses", tmp_path / "ratings", out, "--bands", 40, "--rows", 1
    )
    assert read_output_lines(tmp_path / "ratings")[0] == "user_id,business_id,stars"
    assert read_output_lines(out) == [
        "business_id_1,business_id_2,similarity",
        "a,b,0.5",
    ]


def test_duplicate_listings_are_merged_transitively(spark, run, text_file, out):
    names = {"a": "Café 9", "b": " café 9", "c": "CAFÉ 9", "d": "Cafe 9", "e": "Café 9"}
    listings = [
        {"business_id": key, "name": name, "city": "Brill"}
        for key, name in names.items()
    ]
    raters = {
        "a": "12",
        "b": "1234",
        "c": "34",
        "d": "1234",
        "e": "15",
        "unlisted": "1",
    }
    stars = dict(zip(raters, [5, 2, 1, 3, 3, 3]))
    rating_lines = [
        f"{user},{key},{stars[key]}" for key, users in raters.items() for user in users
    ]
    input_paths = text_file("listings", listings), text_file(
        "ratings.csv", ["x,y,z", *rating_lines]
    )
    merged_df = run("merge-double-listings", *input_paths, out)
    assert_rows_equal(
        merged_df.filter("business_id = 'b' AND user_id IN ('1', '3')"),
        [("1", "b", 5.0, ["a", "b"]), ("3", "b", 2.0, ["b", "c"])],
    )
    assert_rows_equal(spark.read.parquet(f"{out}/retired"), [("a", "b"), ("c", "b")])
    assert_rows_equal(
        spark.read.parquet(f"{out}/businesses").select("business_id"), zip("bde")
    )
    assert read_output_lines(out / "ratings")[0] == "user_id,business_id,stars"
    assert (
        spark.read.csv(f"{out}/ratings", header=True).count() == merged_df.count() == 11
    )


def test_itemset_files(run, text_file, out):
    baskets = {"1": "abz", "2": "ab", "3": "abz", "4": "ab"}
    rows = [f"{item},{basket}" for basket, items in baskets.items() for item in items]
    pairs_path = text_file(
        "pairs.csv", ["who,where", *rows[:4], "who,where", *rows[4:]]
    )
    with pytest.raises(ValueError, match="unknown case"):
        run("mine-baskets", 3, 4, pairs_path, out)
    with pytest.raises(ValueError, match="1 to 3 chunks"):
        run("mine-baskets", 2, 4, pairs_path, out, "--chunks", 4)
    run("mine-baskets", 2, 4, pairs_path, out)

    def read_itemsets(subfolder):
        return ["".join(line["items"]) for line in read_json_lines(out / subfolder)]

    assert read_itemsets("intermediate") == ["a", "b", "z", "ab", "az", "bz", "abz"]
    assert read_itemsets("frequent") == ["a", "b", "ab"]


def test_large_basket_size_threshold_is_exclusive(run, text_file, out):
    sizes = {"u": 71, "v": 71, "w": 70}
    rows = [
        f"{user},{user * (n > 1)}{n}"
        for user, size in sizes.items()
        for n in range(size)
    ]
    run(
        "mine-large-baskets",
        70,
        2,
        text_file("pairs.csv", ["x,y", *rows]),
        out,
        "--chunks",
        1,
    )
    frequent = [
        (line["items"], line["support"]) for line in read_json_lines(out / "frequent")
    ]
    assert frequent == [(["0"], 2), (["1"], 2), (["0", "1"], 2)]


@pytest.mark.parametrize(
    ("method", "prediction"),
    # On business a, u's similarity is positive with v and negative with w. Across v and w,
    # c is positively correlated with a. Mean ratings: u = 3, a = 11/3, c = 3.5.
    [
        ("user-all", 3 + (-0.5 - 0.5) / 2),
        ("item", 3.5 + 4 - 11 / 3),
        ("item-uncentred", 3.5 + 4),
    ],
)
def test_neighbourhood_methods_match_hand_computed_predictions(
    run, text_file, out, method, prediction
):
    rating_lines = ["x,y,z", "u,a,4", "u,b,2", "v,a,5", "v,c,4", "w,a,2", "w,c,3"]
    val_path = text_file("val.csv", ["x,y,z", "u,c,4"])
    rmse = run(
        "predict-ratings", text_file("train.csv", rating_lines), val_path, method, out
    )
    header, line = read_output_lines(out)
    assert header == "user_id,business_id,prediction" and line.startswith("u,c,")
    assert (float(line[4:]), rmse) == pytest.approx((prediction, abs(prediction - 4)))


def test_als_rmse_is_computed_before_clamping(run, text_file, out):
    train_path = text_file("train.csv", ["x,y,z", "u,a,1"])
    val_path = text_file("val.csv", ["x,y,z", "u,a,1", "stranger,a,1"])
    # With a single training rating, ALS underpredicts by exactly the regularisation parameter.
    assert run("predict-ratings", train_path, val_path, "als", out) == pytest.approx(
        0.3, abs=1e-3
    )
    assert read_output_lines(out) == ["user_id,business_id,prediction", "u,a,1.0"]


def test_predict_ratings_writes_predictions_and_returns_rmse(run, text_file, out):
    header = "user_id, business_id, stars"
    train_path = text_file(
        "train.csv", [header, "u,a,4", "u,b,2", header, "v,a,5", "v,c,3"]
    )
    val_path = text_file("val.csv", [header, "w,z,3", "u,c,4"])
    with pytest.raises(ValueError, match="unknown method"):
        run("predict-ratings", train_path, val_path, "oracle", out)
    rmse = run("predict-ratings", train_path, val_path, "user", out)
    assert read_output_lines(out) == [
        "user_id,business_id,prediction",
        "u,c,2.0",
        "w,z,3.0",
    ]
    assert rmse == pytest.approx(2**0.5)


def test_store_profiles(spark, run, text_file, out):
    run(
        "store-profiles",
        text_file("train.csv", ["x,y,z", "u,a,4", "u,b,2", "v,a,5"]),
        out,
    )
    profiles = {
        row[0]: row[1:] for row in spark.read.parquet(f"{out}/user_profiles").collect()
    }
    assert profiles == {"u": (3.0, {"a": 1.0, "b": -1.0}), "v": (5.0, {"a": 0.0})}
    assert_rows_equal(
        spark.read.parquet(f"{out}/business_means"), [("a", 2, 4.5), ("b", 1, 2.0)]
    )


def test_edges_and_communities(run, text_file, out, tmp_path):
    edges = [*combinations("abcd", 2), *combinations("xyz", 2), ("d", "x")]
    rows = [f"{user},{''.join(edge)}" for edge in edges for user in edge]
    pairs_path = text_file("pairs.csv", ["who,where", *rows])
    run("find-communities", 1, pairs_path, tmp_path / "edges", out)
    edge_lines = read_output_lines(tmp_path / "edges")
    assert edge_lines[:4] == [
        "user_id_1,user_id_2,betweenness",
        "d,x,12.0",
        "x,y,5.0",
        "x,z,5.0",
    ]
    assert ["".join(line["members"]) for line in read_json_lines(out)] == [
        "xyz",
        "abcd",
    ]


def test_ranked_edges(run, text_file, out):
    rows = [f"{user},{edge}" for edge in ("ab", "bc", "cd") for user in edge]
    run("rank-edges", 1, text_file("pairs.csv", ["who,where", *rows]), out)
    assert read_output_lines(out)[1:] == ["b,c,4.0", "a,b,3.0", "c,d,3.0"]


def test_k_cores_biconnected_components_and_degrees_of_separation(run, text_file, out):
    rows = [f"{user},{edge}" for edge in ("ab", "ac", "bc", "cd") for user in edge]
    pairs_path = text_file("pairs.csv", ["who,where", *rows])
    cores_df = run("find-cores", 1, pairs_path, out / "cores")
    assert_rows_equal(cores_df, [("a", 2, 2), ("b", 2, 2), ("c", 3, 2), ("d", 1, 1)])
    bridges_df = run("find-blocks", 1, pairs_path, out / "blocks").filter("is_bridge")
    assert_rows_equal(bridges_df, [("c", "d", "c", "d", 2, True, True, False)])
    run("measure-separation", 1, pairs_path, out / "separation")
    assert read_output_lines(out / "separation") == ["distance,n_pairs", "1,4", "2,6"]


def test_run_query_rejects_unknown_query_and_existing_output(spark, run, out):
    with pytest.raises(ValueError, match="unknown query"):
        run("run-query", "everything", get_data_folder("sf0.001"), out)
    command = ["run-query", "input_quality_audit", get_data_folder("sf0.001"), str(out)]
    main(command)
    with pytest.raises(SystemExit):
        main(command)
    assert spark.read.parquet(str(out)).count() == 6
