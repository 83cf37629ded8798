SELECT least(count(*), 10) AS n FROM means
