SELECT target AS index_name, doc_type, count(*) AS documents FROM $build_all_dashboards GROUP BY ALL
