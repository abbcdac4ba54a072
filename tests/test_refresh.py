from ludex.plans import refresh


def test_refresh_swaps_in_a_complete_version(spark, sf0001, tmp_path):
    root = str(tmp_path)
    first = {r.table_name: r for r in refresh.catalogue_refresh(spark, sf0001, root).collect()}
    assert set(first) == set(refresh.SERVED)
    v1 = refresh.current_version(spark, root)
    assert v1 == first["popular_games"].version
    assert refresh.served_table(spark, root, "popular_games").count() == first["popular_games"].rows
    second = refresh.catalogue_refresh(spark, sf0001, root).first()
    assert refresh.current_version(spark, root) == second.version != v1
