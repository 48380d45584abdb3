FROM {{all_info_by_equal_ids}}
