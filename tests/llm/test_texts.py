from pairsim.llm.texts import exclude_documents
from tests.support import largest_task_share


def test_exclude_documents_avoids_skew_on_null_ids(spark, setting, either_join):
    setting("spark.sql.adaptive.enabled", False)
    docs = spark.range(30_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, NULL, id) AS doc_id", "string(id) AS text"
    )
    filtered_df = exclude_documents(docs, spark.range(1, 30_000, 3).toDF("doc_id"))
    assert filtered_df.columns == docs.columns
    assert sorted(int(row.text) for row in filtered_df.collect()) == [
        i for i in range(30_000) if i % 3 != 1
    ]
    assert largest_task_share(filtered_df, "text") < 0.25
