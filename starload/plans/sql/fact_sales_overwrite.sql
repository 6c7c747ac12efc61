SELECT * EXCLUDE (delivery_no) FROM {{source_facts}}
