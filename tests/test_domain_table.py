"""Domain filters from a table of domains, against the filter with one condition for each."""

import random

from lakeward.operators.web import filter_domains
from tests.helpers import canon


def test_table_of_domains_equals_list(spark):
    r = random.Random(4)
    names = ["a", "bb", "c-c", "example", "org", "A"]
    hosts = [".".join(r.choice(names) for _ in range(r.randint(1, 4))) for _ in range(300)]
    rows = [(k, f"https://{h}{r.choice(['', ':8080'])}/x") for k, h in enumerate(hosts)] + [(-1, None), (-2, "no url"), (-3, "")]
    links = spark.createDataFrame(rows, "domain int, dst string")
    domains = ["example.org", "BB.a", "c-c", "xample", "a.example.org"]
    table = spark.createDataFrame([(d,) for d in domains * 2] + [(None,)], "name string")
    found = filter_domains(links, "dst", table)
    assert canon(found.collect()) == canon(filter_domains(links, "dst", domains).collect()) != []
    assert filter_domains(links, "dst", table.where("name = 'x'")).count() == 0
