"""DataFrame operators: role split and merge, the skew-aware keyed scan and as-of
join, and operators over keyed changelogs."""
