"""Tests for the port call and cargo fact tables against hand-computed results."""

from datetime import datetime

import pytest

from quayline import schemas
from quayline.operators.cleaning import nullify_placeholders
from quayline.plans import facts
from tests.support import assert_same_rows, create_df


def create_df_from_tuples(spark, table, columns, rows):
    return create_df(spark, table, (dict(zip(columns.split(), row)) for row in rows))


def read_csv_lines(folder):
    return [
        line
        for part in folder.glob("*.csv")
        for line in part.read_text("utf-8").splitlines()
    ]


@pytest.fixture
def port_calls(spark):
    calls = [
        (2023, 1, "São Brás", "15/03/2023 12:30:00"),
        (2023, 2, "Ilha Azul", "01/01/2024 01:00:00"),
        (2023, 3, "Ilha Azul", None),
        (2024, 4, "Cais Norte", "29/02/2024 23:59:59"),
        (2024, 5, "Cais Norte", "31/02/2024 10:00:00"),
        (2024, 6, "N/A", "02/10/2024 07:00:00"),
        (2024, None, "Cais Sul", "07/07/2024 08:00:00"),
    ]
    durations = [
        (2023, 1, "10,5", "20,25"),
        (2024, 2, "3", "8"),
        (2023, 3, "Valor Discrepante", "valor discrepante"),
        (2024, 4, "1", "2"),
        (2024, 4, "5", "6"),
        (2024, 99, "7", "7"),
        (2024, None, "9", "9"),
    ]
    key_columns = "ano_pasta id_atracacao"
    return facts.build_port_call_fact(
        create_df_from_tuples(
            spark,
            "atracacao",
            f"{key_columns} porto_atracacao data_inicio_operacao",
            calls,
        ),
        create_df_from_tuples(
            spark, "tempos_atracacao", f"{key_columns} t_operacao t_estadia", durations
        ),
    )


def test_calls_join_across_years_and_derive_period_from_operation_start(port_calls):
    period_columns = [
        "data_inicio_operacao",
        "ano_inicio_operacao",
        "mes_inicio_operacao",
    ]
    assert_same_rows(
        port_calls.select("id_atracacao", *period_columns, "t_operacao"),
        [
            (1, datetime(2023, 3, 15, 12, 30), 2023, "03", "10,5"),
            (2, datetime(2024, 1, 1, 1), 2024, "01", "3"),
            (3, None, None, None, "Valor Discrepante"),
            (4, datetime(2024, 2, 29, 23, 59, 59), 2024, "02", "1"),
            (4, datetime(2024, 2, 29, 23, 59, 59), 2024, "02", "5"),
            (5, None, None, None, None),
            (6, datetime(2024, 10, 2, 7), 2024, "10", None),
            (None, datetime(2024, 7, 7, 8), 2024, "07", None),
        ],
    )


def test_cleaning_nulls_exact_placeholders_and_is_idempotent(port_calls):
    cleaned = nullify_placeholders(port_calls)
    assert_same_rows(
        cleaned.where("id_atracacao IN (3, 6)").select(
            "porto_atracacao", "t_operacao", "t_estadia"
        ),
        [("Ilha Azul", None, "valor discrepante"), (None, None, None)],
    )
    assert_same_rows(nullify_placeholders(cleaned), cleaned.collect())


@pytest.mark.parametrize("ansi", [True, False])
def test_containers_derive_commodity_and_net_weight_from_contents(
    spark, set_conf, ansi
):
    set_conf({"spark.sql.ansi.enabled": ansi})
    movements = [
        (10, "Conteinerizada", "22G1", "30"),
        (11, "Conteinerizada", "45G1", "4"),
        (12, "Solta", "0201", "100,5"),
        (13, None, "2601", "900"),
        (14, "conteinerizada", "22G1", "12"),
        (15, "Solta", "7208", "50"),
    ]
    contents = [
        (10, "0901", "15"),
        (10, "1701", "11,5"),
        (14, "0803", "9"),
        (15, "4407", "1"),
        (15, "4409", "2"),
        (77, "1201", "5"),
    ]
    fact = facts.cargo(
        create_df_from_tuples(
            spark,
            "carga",
            "id_carga acondicionamento cd_mercadoria peso_bruto",
            movements,
        ),
        create_df_from_tuples(
            spark,
            "carga_conteinerizada",
            " ".join(schemas.names(schemas.CONTENTS)),
            contents,
        ),
    )
    assert fact.columns == schemas.names(schemas.CARGO_FACT)
    assert_same_rows(
        fact.select("id_carga", "cd_mercadoria", *fact.columns[-4:]),
        [
            (10, "0901", "30", True, "15", "15"),
            (10, "1701", "30", True, "11,5", "11,5"),
            (11, None, "4", True, None, None),
            (12, "0201", "100,5", False, None, "100,5"),
            (13, "2601", "900", False, None, "900"),
            (14, "22G1", "12", False, "9", "12"),
            (15, "7208", "50", False, "1", "50"),
            (15, "7208", "50", False, "2", "50"),
        ],
    )
