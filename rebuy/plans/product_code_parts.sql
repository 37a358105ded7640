-- Family, major and minor codes of each catalogue item.
SELECT item, line, substring(line, 1, 2) AS short, substring(line, 3, 2) AS major, substring(line, 5, 2) AS minor
FROM item_catalog
