SELECT count(*) AS group_count, sum(row_count)::BIGINT AS duplicate_rows FROM {{duplicate_groups}}
