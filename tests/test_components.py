from claimsight.operators.components import connected_components
from claimsight.operators.entity import duplicate_customer_groups
from claimsight.sources import storage


def test_long_chain_and_hub(spark):
    storage.shared_root(spark)
    chain = [(i, i + 1) for i in range(0, 300)]
    hub = [(1000, 1000 + i) for i in range(1, 200)] + [(1200, 1199), (5, 5), (None, 7), (5000, 4999)]
    links = spark.createDataFrame(chain + hub, "a long, b long")
    found = dict(map(tuple, connected_components(links, lambda rows: rows.checkpoint()).collect()))
    assert found == {**{i: 0 for i in range(301)}, **{1000 + i: 1000 for i in range(201)}, 4999: 4999, 5000: 4999}


def test_customers_linked_through_a_chain_of_150(spark):
    storage.shared_root(spark)
    # Each made-up customer shares a hash with the one before or an email with the one after.
    rows = [(i, f"h{(i + 1) // 2}", f"m{i // 2}@example.com", False) for i in range(150)]
    customers = spark.createDataFrame(rows, "customer_id long, ssn_hash string, email string, _deleted boolean")
    groups = duplicate_customer_groups(customers).collect()
    assert {(r.group_id, r.group_size) for r in groups} == {(0, 150)} and len(groups) == 150
