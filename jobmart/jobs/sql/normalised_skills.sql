-- Each skill fact with its posting's capture month and its dictionary entry.
SELECT general_id::BIGINT AS general_id,
    year(grab_date) AS year_grab_date,
    month(grab_date) AS month_grab_date,
    idescoskill_level_3 AS IDESCOSKILL_LEVEL_3,
    escoskill_level_3 AS ESCOSKILL_LEVEL_3,
    esco_v0101_obsolete AS ESCO_V0101_OBSOLETE,
    esco_v0101_description AS ESCO_v0101_DESCRIPTION,
    onet_hier_level_1 AS ONET_HIER_LEVEL_1,
    onet_hier_level_2 AS ONET_HIER_LEVEL_2,
    onet_hier_level_3 AS ONET_HIER_LEVEL_3,
    pillar_softskills AS PILLAR_SOFTSKILLS,
    pillar_digitalskills AS PILLAR_DIGITALSKILLS,
    pillar_bigdata AS PILLAR_BIGDATA,
    esco_v0101_uri AS ESCO_V0101_URI,
    esco_v0101_skillstype AS ESCO_V0101_SKILLSTYPE,
    esco_v0101_reusetype AS ESCO_V0101_REUSETYPE,
    esco_v0101_digcomp AS ESCO_V0101_DIGCOMP,
    esco_v0101_green AS ESCO_V0101_GREEN,
    esco_v0101_ict AS ESCO_V0101_ICT,
    esco_v0101_language AS ESCO_V0101_LANGUAGE,
    esco_v0101_transversal AS ESCO_V0101_TRANSVERSAL,
    esco_v0101_hier_code_3 AS ESCO_V0101_HIER_CODE_3,
    esco_v0101_hier_uri_3 AS ESCO_V0101_HIER_URI_3,
    esco_v0101_hier_label_3 AS ESCO_V0101_HIER_LABEL_3,
    esco_v0101_hier_code_2 AS ESCO_V0101_HIER_CODE_2,
    esco_v0101_hier_uri_2 AS ESCO_V0101_HIER_URI_2,
    esco_v0101_hier_label_2 AS ESCO_V0101_HIER_LABEL_2,
    esco_v0101_hier_code_1 AS ESCO_V0101_HIER_CODE_1,
    esco_v0101_hier_uri_1 AS ESCO_V0101_HIER_URI_1,
    esco_v0101_hier_label_1 AS ESCO_V0101_HIER_LABEL_1,
    esco_v0101_hier_code_0 AS ESCO_V0101_HIER_CODE_0,
    esco_v0101_hier_uri_0 AS ESCO_V0101_HIER_URI_0,
    esco_v0101_hier_label_0 AS ESCO_V0101_HIER_LABEL_0,
    snapshot_id
FROM fact_skills
LEFT JOIN fact_postings USING (snapshot_id, general_id)
LEFT JOIN dim_esco_skill USING (idescoskill_level_3)
