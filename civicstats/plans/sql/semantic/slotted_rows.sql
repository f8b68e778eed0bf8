-- The statistical rows with their cells in a map by column name, as the model refers to them.
SELECT *,
       MAP {'stat_year': stat_year, 'stat_month': stat_month, 'member1': member1, 'member2': member2,
            'value1': value1, 'value2': value2, 'value3': value3} AS by_slot
FROM stat_rows
