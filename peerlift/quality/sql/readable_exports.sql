-- Exported rows with the two opportunity columns as numbers, and junk as null.
SELECT * EXCLUDE (monthly_opportunity, monthly_opportunity_volume),
       try_cast(regexp_extract(COLUMNS('^monthly_opportunity.*'),
                               '^ *([-+]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][-+]?[0-9]+)?) *$', 1) AS DOUBLE) AS '\0'
FROM report_exports
