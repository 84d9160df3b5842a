-- uses: shop_changes
SELECT seq, is_add, doc ->> 'id' AS id, doc ->> 'tm_name' AS tm_name, doc ->> 'logo_url' AS logo_url
FROM (SELECT seq, table_name, true AS is_add, new_doc AS doc FROM shop_changes WHERE op <> 'd'
      UNION ALL
      SELECT seq, table_name, false, old_doc FROM shop_changes WHERE op IN ('u', 'd'))
WHERE table_name = 'base_trademark' AND (doc ->> 'id') IS NOT NULL
