WITH
-- include open_close
authors AS (
    SELECT git_org, repo, pr_number, login FROM open_close
    QUALIFY row_number() OVER (PARTITION BY git_org, repo, pr_number ORDER BY action DESC) = 1
),
own AS (SELECT git_org, repo, login, count(*) AS n FROM authors GROUP BY ALL),
ranked AS (
    SELECT *, row_number() OVER w AS place, sum(n) OVER w AS together, sum(n) OVER (PARTITION BY git_org, repo) AS prs
    FROM own WINDOW w AS (PARTITION BY git_org, repo ORDER BY n DESC, login ROWS UNBOUNDED PRECEDING)
)
SELECT git_org, repo, CAST(max(prs) AS BIGINT) AS prs, count(*) AS authors,
       min(place) FILTER (WHERE 2 * together >= prs) AS bus_factor,
       min(login) FILTER (WHERE place = 1) AS top_author, max(n) / max(prs) AS top_share
FROM ranked GROUP BY git_org, repo
