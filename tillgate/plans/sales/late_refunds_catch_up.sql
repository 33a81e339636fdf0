WITH documents AS (
    FROM ({{passed_documents}}) d
    ANTI JOIN refunds r ON r.club_id = d.own_club_id AND r.refund_id = d.document_id
)
{{refund_rows}}
