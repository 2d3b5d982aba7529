select release_group, worldwide_gross, domestic_gross, foreign_gross, source_file, count(*) as copies
from box_office_snapshots
group by release_group, worldwide_gross, domestic_gross, foreign_gross, source_file
having count(*) >= 2
