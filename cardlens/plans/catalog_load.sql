-- catalog_load: what the job of the same name returns, stated in DuckDB SQL.
WITH lines AS (
    SELECT drop_id, line_no, timezone('UTC', any_value(fetched_at)) AS fetched_at, any_value(line) AS line
    FROM card_drops
    GROUP BY drop_id, line_no
),
cleaned AS (
    SELECT *, regexp_replace(regexp_replace(regexp_replace(line, '^\x{FEFF}', ''), '^\s+|\s+$', '', 'g'), ',$', '') AS t
    FROM lines
),
classified AS (
    SELECT *,
           CASE WHEN t IN ('[', ']', '') THEN 'skip'
                WHEN NOT json_valid(t) THEN 'not_json'
                WHEN json_type(t) <> 'OBJECT' THEN 'not_object'
                WHEN coalesce(json_type(t, '$.id') <> 'VARCHAR', true) THEN 'no_id'
                WHEN NOT (coalesce(json_type(t, '$."cmc"') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'NULL'), true)
                AND coalesce(json_type(t, '$."colors"') IN ('ARRAY', 'NULL'), true)
                AND coalesce(json_type(t, '$."color_identity"') IN ('ARRAY', 'NULL'), true)
                AND coalesce(json_type(t, '$."produced_mana"') IN ('ARRAY', 'NULL'), true)
                AND coalesce(json_type(t, '$."keywords"') IN ('ARRAY', 'NULL'), true)
                AND coalesce(json_type(t, '$."legalities"') IN ('OBJECT', 'NULL'), true)
                AND coalesce(json_type(t, '$."image_uris"') IN ('OBJECT', 'NULL'), true)
                AND coalesce(json_type(t, '$."finishes"') IN ('ARRAY', 'NULL'), true)
                AND coalesce(json_type(t, '$."games"') IN ('ARRAY', 'NULL'), true)
                AND coalesce(json_type(t, '$."prices"') IN ('OBJECT', 'NULL'), true)
                AND coalesce(json_type(t, '$."edhrec_rank"') IN ('BIGINT', 'UBIGINT', 'NULL'), true)
                AND coalesce(json_type(t, '$."market_id"') IN ('BIGINT', 'UBIGINT', 'NULL'), true)
                AND coalesce(json_type(t, '$."shop_id"') IN ('BIGINT', 'UBIGINT', 'NULL'), true)
                AND coalesce(json_type(t, '$."digital"') IN ('BOOLEAN', 'NULL'), true)
                AND coalesce(json_type(t, '$."card_faces"') = 'NULL' OR (json_type(t, '$."card_faces"') = 'ARRAY' AND list_bool_and(list_transform(json_extract(t, '$."card_faces"[*]'), lambda e: json_type(e) IN ('OBJECT', 'NULL')))), true)) THEN 'bad_field'
                ELSE 'record' END AS kind
    FROM cleaned
),
records AS (
    SELECT json_transform(t, '{"id":"VARCHAR","oracle_id":"VARCHAR","name":"VARCHAR","lang":"VARCHAR","released_at":"VARCHAR","uri":"VARCHAR","set_code":"VARCHAR","set_name":"VARCHAR","collector_number":"VARCHAR","layout":"VARCHAR","mana_cost":"VARCHAR","cmc":"DOUBLE","type_line":"VARCHAR","oracle_text":"VARCHAR","flavor_text":"VARCHAR","power":"VARCHAR","toughness":"VARCHAR","loyalty":"VARCHAR","colors":["VARCHAR"],"color_identity":["VARCHAR"],"produced_mana":["VARCHAR"],"keywords":["VARCHAR"],"legalities":{"core":"VARCHAR","frontier":"VARCHAR","heritage":"VARCHAR","eternal":"VARCHAR","relic":"VARCHAR","common_cup":"VARCHAR","duel":"VARCHAR","brawl_cup":"VARCHAR","oldschool":"VARCHAR","casual":"VARCHAR"},"rarity":"VARCHAR","artist":"VARCHAR","illustration_id":"VARCHAR","image_uris":{"small":"VARCHAR","normal":"VARCHAR","large":"VARCHAR","png":"VARCHAR"},"finishes":["VARCHAR"],"games":["VARCHAR"],"prices":{"usd":"VARCHAR","usd_foil":"VARCHAR","usd_etched":"VARCHAR","eur":"VARCHAR","eur_foil":"VARCHAR","tix":"VARCHAR"},"edhrec_rank":"BIGINT","market_id":"BIGINT","shop_id":"BIGINT","digital":"BOOLEAN","card_faces":[{"name":"VARCHAR","mana_cost":"VARCHAR","type_line":"VARCHAR","oracle_text":"VARCHAR","power":"VARCHAR","toughness":"VARCHAR"}]}') AS r, drop_id, line_no, fetched_at
    FROM classified
    WHERE kind = 'record'
),
record_rows AS (
    SELECT r.*, drop_id, line_no, fetched_at FROM records
)
SELECT * FROM record_rows
