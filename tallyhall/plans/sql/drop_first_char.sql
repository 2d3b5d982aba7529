with cells as (
    select 'worldwide_gross' as column_name, worldwide_gross as cell from box_office_snapshots
    union all select 'domestic_gross', domestic_gross from box_office_snapshots
    union all select 'foreign_gross', foreign_gross from box_office_snapshots
)
select column_name, cell, cell[2:] as rest from cells
