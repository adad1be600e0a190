CASE WHEN violation_county IN ('NY', 'NYC', 'MANHATTAN') THEN 'MANHATTAN'
     WHEN violation_county IN ('K', 'KINGS') THEN 'BROOKLYN'
     WHEN violation_county IN ('Q', 'QUEEN', 'QUEENS') THEN 'QUEENS'
     WHEN violation_county IN ('BX', 'BRONX') THEN 'BRONX'
     WHEN violation_county IN ('R', 'RICH', 'RC') THEN 'RICHMOND'
     ELSE 'OTHER' END
