WITH named AS (
    SELECT
        *,
        salutation.replace('&', '&amp;').replace('<', '&lt;').replace('>', '&gt;')
            .replace('"', '&quot;').replace('''', '&#x27;') AS name
    FROM {{balance_rows}}
)
SELECT
    cu_id, num, bill_name, greeting, email, account, balance_due,
    'Acme Statement May 5, 2025 – Balance Due ' || dollars AS subject,
    '<p>Dear ' || name || '</p><p>Your Acme statement balance is <strong>' || dollars
    || '</strong>. Please see your invoice attached.</p>' AS html,
    regexp_matches(salutation, '[&<>"'']') AS escaped
FROM named
