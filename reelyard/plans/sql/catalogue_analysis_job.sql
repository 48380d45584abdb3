SELECT 'table_inventory' AS output_name, count(*) AS row_count FROM {{table_inventory}}
UNION ALL SELECT 'missing_counts', count(*) FROM {{missing_counts}}
UNION ALL SELECT 'duplicate_groups', count(*) FROM {{duplicate_groups}}
UNION ALL SELECT 'duplicate_row_total', count(*) FROM {{duplicate_row_total}}
UNION ALL SELECT 'clean_movies', count(*) FROM {{clean_movies}}
UNION ALL SELECT 'numeric_summary', count(*) FROM {{numeric_summary}}
UNION ALL SELECT 'histograms', count(*) FROM {{histograms}}
UNION ALL SELECT 'runtime_density', count(*) FROM {{runtime_density}}
UNION ALL SELECT 'correlation_matrix', count(*) FROM {{correlation_matrix}}
UNION ALL SELECT 'top_voted', count(*) FROM {{top_voted}}
UNION ALL SELECT 'top_budget', count(*) FROM {{top_budget}}
UNION ALL SELECT 'top_revenue', count(*) FROM {{top_revenue}}
UNION ALL SELECT 'top_flops', count(*) FROM {{top_flops}}
UNION ALL SELECT 'movies_per_year', count(*) FROM {{movies_per_year}}
UNION ALL SELECT 'movies_per_country', count(*) FROM {{movies_per_country}}
UNION ALL SELECT 'top_countries', count(*) FROM {{top_countries}}
UNION ALL SELECT 'movies_per_collection', count(*) FROM {{movies_per_collection}}
UNION ALL SELECT 'top_collections', count(*) FROM {{top_collections}}
UNION ALL SELECT 'genre_counts', count(*) FROM {{genre_counts}}
