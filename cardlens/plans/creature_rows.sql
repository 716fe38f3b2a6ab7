-- creature_rows: what the job of the same name returns, stated in DuckDB SQL.
WITH creatures AS (
    SELECT * FROM cards WHERE contains(lower(type_line), 'creature')
)
SELECT id, name, lang, mana_cost, released_at, color_identity, layout, keywords, loyalty, power,
       toughness, produced_mana, type_line, prices
FROM creatures
