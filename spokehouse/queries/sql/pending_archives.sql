SELECT bucket_id, key[4:9] AS month, min(key) AS object_key, count(DISTINCT key) AS listed_keys
FROM (SELECT bucket_id, unnest(regexp_extract_all(body, '<Key>([^<]*)</Key>', 1)) AS key FROM bucket_listings) listed
WHERE regexp_full_match(key, '(?s)JC-20(19|2[0-4]).*\.zip') AND NOT EXISTS (
    SELECT 1 FROM landed_files f WHERE f.bucket_id = listed.bucket_id AND suffix(file_path, '/JC-' || key[4:9] || '.csv')
)
GROUP BY ALL
