from edgemeter.operators.ranking import top_items_with_total
from tests.support.rows import make_df, collect_sorted_rows


def test_total_includes_items_outside_top_n(spark):
    rows = [("k", "b", 2), ("k", "b", 3), ("k", "a", 5), ("k", "c", 1), ("k", "d", -20)]
    df = make_df(spark, "key string, item string, amount int", [*rows, (None, "z", 4)])
    top_df = top_items_with_total(df, ["key"], ["item"], ["amount"], 2)
    assert collect_sorted_rows(
        top_df, "key", "rank", "item", "amount", "key_total"
    ) == [
        (None, 1, "z", 4, 4),
        ("k", 1, "a", 5, -9),
        ("k", 2, "b", 5, -9),
    ]
