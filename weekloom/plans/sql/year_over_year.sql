-- uses: totals
WITH weeks AS (
    SELECT
        this.g,
        this.yearweek,
        sum(this.qty) AS qty,
        count(earlier.qty) AS common_series,
        coalesce(sum(this.qty) FILTER (earlier.qty IS NOT NULL), 0) AS common_qty,
        coalesce(sum(earlier.qty), 0) AS common_prior_qty
    FROM totals AS this
    LEFT JOIN totals AS earlier ON earlier.s IS NOT DISTINCT FROM this.s AND earlier.yearweek = this.yearweek - 100
    GROUP BY ALL
)
SELECT
    unnest(this.g),
    this.yearweek,
    this.qty,
    earlier.qty AS prior_qty,
    this.common_series,
    this.common_qty,
    this.common_prior_qty,
    this.common_qty / nullif(this.common_prior_qty, 0) AS like_for_like
FROM weeks AS this
LEFT JOIN weeks AS earlier ON earlier.g IS NOT DISTINCT FROM this.g AND earlier.yearweek = this.yearweek - 100
