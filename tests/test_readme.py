"""Tests that the README examples run as written and every job is documented."""

import re
from pathlib import Path

from erstwhile.jobs.registry import get_all_commands
from tests.support import bag

ROOT = Path(__file__).parent.parent


def test_readme_examples_run(spark):
    text = (ROOT / "README.md").read_text(encoding="utf-8")
    namespace = {}
    for example in re.findall(r"```python\n(.*?)```", text, re.DOTALL):
        exec(example, namespace)
    assert bag(namespace["table"].current.select("id", "team")) == bag(
        [(1, "Returns"), (2, "Fleet")]
    )
    assert bag(namespace["chain"].restore(namespace["plan"].applied)) == bag(
        [(1, "Ada", "Billing")]
    )
    assert bag(namespace["sink"].store.load().current.select("id")) == bag([(1,)])
    deleted = namespace["capture"].changes().filter("change_type = 'delete'")
    assert bag(deleted.select("name")) == bag([("Bo",)])
    assert bag(namespace["ada"].select("team")) == bag([("Billing",)])


def test_every_job_is_listed():
    text = (ROOT / "erstwhile/jobs/README.md").read_text(encoding="utf-8")
    assert sorted(re.findall(r"^\| `(\w+)`", text, re.MULTILINE)) == list(
        get_all_commands()
    )
