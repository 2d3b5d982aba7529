select distinct season, cast(season as varchar) || '-' || substr(cast(season + 1 as varchar), 3) as formatted_season from api_payloads
