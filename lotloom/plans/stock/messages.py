"""MES message format: render stock commands as SOAP requests and parse the XML responses."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime
from xml.sax.saxutils import escape, quoteattr

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, concat, lit, posexplode, when

from lotloom.functions import markup
from lotloom.functions.markup import xml_element
from lotloom.functions.text import equals_or_false, map_codes
from lotloom.functions.times import timestamp_ntz_lit, format_slash_timestamp
from lotloom.operators.identifiers import assign_transaction_ids
from lotloom.plans.stock.movements import IN, IN_OUT, OUT

# Constants defined by the MES interface.
FUNCTION_IDS = {IN: "FinishGoodsIn", OUT: "FinishGoodsOut"}
MODULE_ID = "ERP"
SUCCESS_RESULT = "success"
DEFAULT_MESSAGE = "XML"

SOAP_NAMESPACE = "http://schemas.xmlsoap.org/soap/envelope/"
HTTP_OK = 200


@dataclass(frozen=True)
class SenderConfig:
    """Settings that identify a site to its MES. Each mapping holds the attributes of the XML element of that name."""

    namespace: str = "urn:mes:integration"
    computer: str = "lotloom"
    user: str = "lotloom"
    request: Mapping[str, str] = field(default_factory=lambda: {"type": "sync"})
    host: Mapping[str, str] = field(default_factory=dict)
    service: Mapping[str, str] = field(default_factory=dict)


def expand_commands(movements: DataFrame) -> DataFrame:
    """Explode movements into commands. A reversal becomes a stock-in (``step`` 0) and a stock-out (``step`` 1).

    ``direction`` holds the command's direction, and the original direction is preserved as ``movement``.
    """
    movement = col("movement")
    directions = when(movement == IN_OUT, lit([IN, OUT])).otherwise(array(movement))
    return movements.withColumnRenamed("direction", "movement").select(
        "*", posexplode(directions).alias("step", "direction")
    )


def takes_box_back(command: Mapping[str, object]) -> bool:
    """Return whether the command is a reversal's stock-out. The MES needs time to post the preceding stock-in."""
    return command["direction"] == OUT and command["box_no"] is not None


def render_requests(
    commands: DataFrame,
    run_ts: datetime,
    sender: SenderConfig = SenderConfig(),
    last_issued_id: str | None = None,
) -> DataFrame:
    """Add ``transaction_id``, ``run_ts``, ``function_id`` and ``request_xml``. IDs define each order's send sequence.

    ``request_xml`` is null if the command's order or box number cannot be represented in XML.
    """
    sort_keys = ["event_ts", "movement", "box_no", "customer_lot", "step"]
    with_ids = assign_transaction_ids(
        commands, "order_no", sort_keys, run_ts, last_issued_id
    )
    with_metadata = with_ids.withColumns(
        {
            "run_ts": timestamp_ntz_lit(run_ts),
            "function_id": map_codes("direction", FUNCTION_IDS),
        }
    )
    return with_metadata.withColumn(
        "request_xml", _build_soap_envelope(sender, _build_request_xml(sender))
    )


def evaluate_responses(calls: DataFrame) -> DataFrame:
    """Replace each call's ``body`` with the parsed ``result`` and ``message`` and two non-null success flags.

    ``ok_strict`` requires the MES to report success. ``ok_replay`` requires only an HTTP 200 response, because during
    a replay the MES rejects boxes that it already has.
    """
    result = markup.extract_element_text("body", "result")
    is_http_ok = equals_or_false("http_code", HTTP_OK)
    return calls.withColumns(
        {
            "result": result,
            "message": coalesce(
                markup.extract_element_text("body", "sysmsg"), lit(DEFAULT_MESSAGE)
            ),
            "ok_strict": is_http_ok & equals_or_false(result, SUCCESS_RESULT),
            "ok_replay": is_http_ok,
        }
    ).drop("body")


def _build_request_xml(sender: SenderConfig) -> Column:
    order_no = markup.escape("order_no")
    box_xml = xml_element("boxno", markup.escape("box_no"))
    stock_in = _build_parameter_xml(
        "finishgoodsin",
        concat(
            xml_element("fgdinno", order_no), xml_element("fgdinitemno", "1"), box_xml
        ),
    )
    stock_out = _build_parameter_xml("fgdinno", order_no, "<desc/>")
    identity = xml_element(
        "identity",
        xml_element("transactionid", col("transaction_id")),
        xml_element("moduleid", MODULE_ID),
        xml_element("functionid", col("function_id")),
        xml_element("computername", escape(sender.computer)),
        xml_element("curuserno", escape(sender.user)),
        xml_element("sendtime", format_slash_timestamp("send_ts")),
    )
    return concat(
        lit(
            f"<request{_format_xml_attributes(sender.request)}><host{_format_xml_attributes(sender.host)}/>"
        ),
        concat(
            lit(f'<service{_format_xml_attributes(sender.service)} name="'),
            "function_id",
            lit('"/>'),
        ),
        identity,
        xml_element(
            "parameter", when(col("direction") == IN, stock_in).otherwise(stock_out)
        ),
        lit("</request>"),
    )


def _build_parameter_xml(name: str, value: Column, *trailing_xml: str) -> Column:
    return xml_element(
        name,
        f"<name>{name}</name><type>String</type>",
        xml_element("value", value),
        *trailing_xml,
    )


def _build_soap_envelope(sender: SenderConfig, request: Column) -> Column:
    namespaces = _format_xml_attributes(
        {"xmlns:soap": SOAP_NAMESPACE, "xmlns:mes": sender.namespace}
    )
    payload = xml_element(
        "mes:invokeSrv", xml_element("mes:InXml", "<![CDATA[", request, "]]>")
    )
    return concat(
        lit(f"<soap:Envelope{namespaces}>"),
        xml_element("soap:Body", payload),
        lit("</soap:Envelope>"),
    )


def _format_xml_attributes(attributes: Mapping[str, str]) -> str:
    return "".join(f" {name}={quoteattr(value)}" for name, value in attributes.items())
