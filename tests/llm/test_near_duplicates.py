import re
from itertools import combinations

from tests.llm.corpus import (
    BLANK_TEXTS,
    SMALL_BATCH_CONF,
    TextGenerator,
    documents,
    read_stored_rows,
    collect_sorted_tuples,
    sort_rows,
)
from tests.support import create_df
from tillbook.llm import crowds
from tillbook.llm.components import Components
from tillbook.llm.jobs import near_duplicate_report
from tillbook.llm.lsh_forest import LSHForest, neighbours, signatures
from tillbook.llm.near_duplicates import SimilarityConfig, find_near_duplicate_groups


def brute_force_duplicate_groups(
    rows: list[tuple], shingle_size: int, threshold_pct: int
) -> list[tuple]:
    def get_shingles(text):
        lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
        starts = range(max(len(words) - shingle_size + 1, 1) if words else 0)
        return {" ".join(words[start : start + shingle_size]) for start in starts}

    shingle_sets = {
        doc_id: get_shingles(text) for doc_id, text in rows if doc_id is not None
    }
    group_ids = {doc_id: doc_id for doc_id in shingle_sets}
    for (a, shingles_a), (b, shingles_b) in combinations(shingle_sets.items(), 2):
        min_size, max_size = sorted([len(shingles_a), len(shingles_b)])
        if min_size and 100 * min_size >= threshold_pct * max_size:
            overlap = len(shingles_a & shingles_b)
            if 100 * overlap >= threshold_pct * (min_size + max_size - overlap):
                low, high = sorted([group_ids[a], group_ids[b]])
                group_ids = {
                    doc_id: low if g == high else g for doc_id, g in group_ids.items()
                }
    return sort_rows(
        (doc_id, len(get_shingles(text)), group_ids.get(doc_id))
        for doc_id, text in rows
    )


def test_large_clusters_chains_and_edge_cases_match_brute_force(
    spark, configure, monkeypatch
):
    configure(SMALL_BATCH_CONF)
    monkeypatch.setattr(crowds, "TILE_SIDE", 20)
    gen = TextGenerator(1)
    original = gen.text(120)
    passage = gen.text(90)
    chain = [gen.text(100)]
    for _ in range(25):
        chain.append(gen.edited(chain[-1], 2))
    long_text = gen.text(30_000)
    texts = [
        *(gen.edited(original, gen.randint(1, 5)) for _ in range(120)),
        *(f"{passage} {gen.text(gen.randint(3, 25))}" for _ in range(80)),
        *chain,
        *[gen.text(40)] * 30,
        *(long_text, gen.edited(long_text, 100)),
        *("One two", "one\tTWO", "one", "Éa b c", "éa b c"),
        *BLANK_TEXTS * 2,
    ]
    gen.shuffle(texts)
    rows = [*enumerate(texts, -5), (None, original), (0, texts[5])]
    input_df = documents(spark, rows, "node", "size", "component_id", "root")

    expected = brute_force_duplicate_groups(rows, 3, 85)
    assert (
        collect_sorted_tuples(
            find_near_duplicate_groups(input_df, SimilarityConfig(3, 85))
        )
        == expected
    )
    assert 50 < len({component for _, _, component in expected}) < 200


def test_similarity_threshold_is_inclusive():
    words = [b"w%d" % i for i in range(20)]
    assert SimilarityConfig(1, 85).holds(b" ".join(words), b" ".join(words[:17]))
    assert not SimilarityConfig(1, 85).holds(b" ".join(words), b" ".join(words[:16]))
    assert not SimilarityConfig().holds(b"", b" ")


def test_candidate_pairs_scale_linearly_with_cluster_size(spark):
    gen, forest = TextGenerator(2), LSHForest(trees=4)
    original = gen.text(200)
    rows = [(doc_id, gen.edited(original, 1)) for doc_id in range(1500)]
    nodes_df = signatures(documents(spark, rows), 5, forest).withColumnRenamed(
        "doc_id", "node"
    )
    pair_count = neighbours(nodes_df, forest).filter("crowd IS NULL").count()
    assert len(rows) < pair_count < len(rows) * forest.trees * forest.leaf_size / 2


def test_connected_components_of_shuffled_path_and_star_graphs(spark):
    path = TextGenerator(3).sample(range(60), 60)
    edges = [*zip(path, path[1:]), *((leaf, 200) for leaf in range(100, 120))]
    components = Components.unlinked(spark).linked(
        create_df(spark, "low long, high long", edges)
    )
    nodes_df = create_df(
        spark, "id long", [(node,) for node in (*path, 100, 119, 200, 300)]
    )
    assert dict(
        collect_sorted_tuples(components.label(nodes_df, "id", "component"))
    ) == {
        **dict.fromkeys(path, 0),
        **{100: 100, 119: 100, 200: 100, 300: 300},
    }


def test_report_matches_brute_force(spark, small_data):
    expected = brute_force_duplicate_groups(
        read_stored_rows(small_data, "documents", "doc_id", "text"), 3, 85
    )
    assert collect_sorted_tuples(near_duplicate_report(spark, small_data)) == sort_rows(
        (*row, row[0] == row[2]) for row in expected
    )
