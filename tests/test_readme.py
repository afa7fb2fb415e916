"""Test that the operator example in the README runs as written."""

import re
from datetime import date
from pathlib import Path


def test_readme_operator_example_runs(table, capsys):
    examples = re.findall(
        r"```python\n(.*?)```",
        (Path(__file__).parent.parent / "README.md").read_text(),
        re.DOTALL,
    )
    (example,) = (code for code in examples if "star_query" in code)
    january = date(2024, 1, 1)
    march = date(2024, 3, 1)
    changes = table(
        "customer_id int, changed_at date, seq int, op string, tier string",
        [(1, january, 1, "I", "iron"), (1, march, 2, "U", "gold")],
    )
    sales = table(
        "customer_id int, sold_at date, amount int", [(1, january, 10), (1, march, 25)]
    )
    exec(example, {"changes": changes, "sales": sales})
    assert sorted(re.findall(r"\|(\w+)\| *(\d+)\|", capsys.readouterr().out)) == [
        ("gold", "25"),
        ("iron", "10"),
    ]
