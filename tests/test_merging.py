from compare import assert_same

from ludex.plans import load


def test_publishers_and_specs_match_the_query(spark, sf001, odd):
    for folder in (sf001, odd):
        assert_same(load.load_publishers_specs_job(spark, folder), load.PUBLISHERS_SPECS_SQL, folder)
