-- catalog_profile: what the job of the same name returns, stated in DuckDB SQL.
WITH counts AS (
    SELECT 'id' AS "column", 0 AS position, 'string' AS data_type, count(id) AS non_null FROM cards
    UNION ALL SELECT 'oracle_id' AS "column", 1 AS position, 'string' AS data_type, count(oracle_id) AS non_null FROM cards
    UNION ALL SELECT 'name' AS "column", 2 AS position, 'string' AS data_type, count(name) AS non_null FROM cards
    UNION ALL SELECT 'lang' AS "column", 3 AS position, 'string' AS data_type, count(lang) AS non_null FROM cards
    UNION ALL SELECT 'released_at' AS "column", 4 AS position, 'string' AS data_type, count(released_at) AS non_null FROM cards
    UNION ALL SELECT 'uri' AS "column", 5 AS position, 'string' AS data_type, count(uri) AS non_null FROM cards
    UNION ALL SELECT 'set_code' AS "column", 6 AS position, 'string' AS data_type, count(set_code) AS non_null FROM cards
    UNION ALL SELECT 'set_name' AS "column", 7 AS position, 'string' AS data_type, count(set_name) AS non_null FROM cards
    UNION ALL SELECT 'collector_number' AS "column", 8 AS position, 'string' AS data_type, count(collector_number) AS non_null FROM cards
    UNION ALL SELECT 'layout' AS "column", 9 AS position, 'string' AS data_type, count(layout) AS non_null FROM cards
    UNION ALL SELECT 'mana_cost' AS "column", 10 AS position, 'string' AS data_type, count(mana_cost) AS non_null FROM cards
    UNION ALL SELECT 'cmc' AS "column", 11 AS position, 'double' AS data_type, count(*) FILTER (WHERE cmc IS NOT NULL AND NOT isnan(cmc)) AS non_null FROM cards
    UNION ALL SELECT 'type_line' AS "column", 12 AS position, 'string' AS data_type, count(type_line) AS non_null FROM cards
    UNION ALL SELECT 'oracle_text' AS "column", 13 AS position, 'string' AS data_type, count(oracle_text) AS non_null FROM cards
    UNION ALL SELECT 'flavor_text' AS "column", 14 AS position, 'string' AS data_type, count(flavor_text) AS non_null FROM cards
    UNION ALL SELECT 'power' AS "column", 15 AS position, 'string' AS data_type, count(power) AS non_null FROM cards
    UNION ALL SELECT 'toughness' AS "column", 16 AS position, 'string' AS data_type, count(toughness) AS non_null FROM cards
    UNION ALL SELECT 'loyalty' AS "column", 17 AS position, 'string' AS data_type, count(loyalty) AS non_null FROM cards
    UNION ALL SELECT 'colors' AS "column", 18 AS position, 'array<string>' AS data_type, count(colors) AS non_null FROM cards
    UNION ALL SELECT 'color_identity' AS "column", 19 AS position, 'array<string>' AS data_type, count(color_identity) AS non_null FROM cards
    UNION ALL SELECT 'produced_mana' AS "column", 20 AS position, 'array<string>' AS data_type, count(produced_mana) AS non_null FROM cards
    UNION ALL SELECT 'keywords' AS "column", 21 AS position, 'array<string>' AS data_type, count(keywords) AS non_null FROM cards
    UNION ALL SELECT 'legalities' AS "column", 22 AS position, 'struct<core:string,frontier:string,heritage:string,eternal:string,relic:string,common_cup:string,duel:string,brawl_cup:string,oldschool:string,casual:string>' AS data_type, count(legalities) AS non_null FROM cards
    UNION ALL SELECT 'rarity' AS "column", 23 AS position, 'string' AS data_type, count(rarity) AS non_null FROM cards
    UNION ALL SELECT 'artist' AS "column", 24 AS position, 'string' AS data_type, count(artist) AS non_null FROM cards
    UNION ALL SELECT 'illustration_id' AS "column", 25 AS position, 'string' AS data_type, count(illustration_id) AS non_null FROM cards
    UNION ALL SELECT 'image_uris' AS "column", 26 AS position, 'struct<small:string,normal:string,large:string,png:string>' AS data_type, count(image_uris) AS non_null FROM cards
    UNION ALL SELECT 'finishes' AS "column", 27 AS position, 'array<string>' AS data_type, count(finishes) AS non_null FROM cards
    UNION ALL SELECT 'games' AS "column", 28 AS position, 'array<string>' AS data_type, count(games) AS non_null FROM cards
    UNION ALL SELECT 'prices' AS "column", 29 AS position, 'struct<usd:string,usd_foil:string,usd_etched:string,eur:string,eur_foil:string,tix:string>' AS data_type, count(prices) AS non_null FROM cards
    UNION ALL SELECT 'edhrec_rank' AS "column", 30 AS position, 'bigint' AS data_type, count(edhrec_rank) AS non_null FROM cards
    UNION ALL SELECT 'market_id' AS "column", 31 AS position, 'bigint' AS data_type, count(market_id) AS non_null FROM cards
    UNION ALL SELECT 'shop_id' AS "column", 32 AS position, 'bigint' AS data_type, count(shop_id) AS non_null FROM cards
    UNION ALL SELECT 'digital' AS "column", 33 AS position, 'boolean' AS data_type, count(digital) AS non_null FROM cards
    UNION ALL SELECT 'card_faces' AS "column", 34 AS position, 'array<struct<name:string,mana_cost:string,type_line:string,oracle_text:string,power:string,toughness:string>>' AS data_type, count(card_faces) AS non_null FROM cards
)
SELECT "column", CAST(position AS INTEGER) AS position, data_type, CAST(non_null AS BIGINT) AS non_null,
       CAST((SELECT count(*) FROM cards) AS BIGINT) AS rows
FROM counts
