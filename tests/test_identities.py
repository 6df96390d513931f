import random

from silvertide.plans.identities import link_accounts


def people(spark, rows):
    frame = spark.createDataFrame(rows, "CUSTOMER_ID bigint, EMAIL string, PHONE string")
    return {r.CUSTOMER_ID: (r.person_id, r.account_count) for r in link_accounts(frame).collect()}


def test_contacts_link_in_any_writing_and_over_other_accounts(spark):
    # Contacts made up for the test.
    rows = [(5, " Ann@Example.com\n", None), (9, "ann@example.COM", "+91 98765-43210"), (3, None, "09876543210"),
            (3, "old@example.com", None), (7, "OLD@example.com", "12345"), (8, "no mail", "12345"), (2, "no mail", ""), (2, "no mail", ""),
            (None, "ann@example.com", None)]
    assert people(spark, rows) == {**dict.fromkeys([3, 5, 7, 9], (3, 4)), 8: (8, 1), 2: (2, 1)}
    assert people(spark, []) == {}


def test_groups_match_a_search_account_by_account(spark):
    random.seed(4)
    # One phone that a third of the accounts share, a long chain of emails, and random pairs.
    rows = [(i, None, "5550001111") for i in range(0, 90, 3)] + [(i + d, f"m{i}@x.org", None) for i in range(100, 160) for d in (0, 1)]
    rows += [(random.randrange(300), f"r{random.randrange(200)}@x.org", None) for _ in range(150)]
    group = {i: {i} for i, _, _ in rows}
    for contact in {r[1:] for r in rows}:
        joined = set().union(*(group[i] for i, *c in rows if tuple(c) == contact))
        group.update(dict.fromkeys(joined, joined))
    assert people(spark, rows) == {i: (min(g), len(g)) for i, g in group.items()}
