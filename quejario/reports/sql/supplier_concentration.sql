WITH shares AS (
    SELECT giro, filing_year, count(*) AS n,
           count(*) / sum(count(*)) OVER w AS share,
           row_number() OVER (w ORDER BY count(*) DESC) AS place
    FROM described_facts
    GROUP BY giro, filing_year, proveedor_id
    WINDOW w AS (PARTITION BY giro, filing_year)
)
SELECT giro, filing_year, CAST(sum(n) AS BIGINT) AS complaints, count(*) AS suppliers,
       sum(share * share) AS hhi, sum(share) FILTER (place <= 4) AS top4_share
FROM shares
GROUP BY giro, filing_year
